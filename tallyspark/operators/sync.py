"""Delivery of library videos to an outside table: outbox decisions and outcome counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def requested_keys(requests: DataFrame) -> DataFrame:
    """(request_id, requested_at, ukey) per distinct asked key; empty requests give nothing."""
    return (
        requests.where(F.size("video_keys") > 0)
        .select("request_id", "requested_at", F.explode(F.array_distinct("video_keys")).alias("ukey"))
        .where(F.col("ukey").isNotNull())
    )


def sync_outbox(requests: DataFrame, receipts: DataFrame, library: DataFrame, all_requests: DataFrame | None = None) -> DataFrame:
    """Per request and distinct asked key: 'send', 'already_synced' or 'unknown'.

    A key is already synced when an earlier request (by requested_at, then
    request_id) delivered it successfully. The earliest successful request per
    key is one aggregate, joined back by key. ``all_requests`` gives the times of
    the receipts' requests where these are more than ``requests``.
    """
    asked = requested_keys(requests)
    order = F.struct("requested_at", "request_id")
    first_ok = (
        receipts.where(F.col("ok"))
        .select("request_id", "ukey")
        .join((requests if all_requests is None else all_requests).select("request_id", "requested_at"), "request_id")
        .groupBy("ukey")
        .agg(F.min(order).alias("_first_ok"))
    )
    known = library.select("ukey").withColumn("_known", F.lit(True))
    out = asked.join(known, "ukey", "left").join(first_ok, "ukey", "left")
    earlier = F.coalesce(F.col("_first_ok") < F.struct("requested_at", "request_id"), F.lit(False))
    status = (
        F.when(~F.coalesce(F.col("_known"), F.lit(False)), F.lit("unknown"))
        .when(earlier, F.lit("already_synced"))
        .otherwise(F.lit("send"))
    )
    return out.select("request_id", "ukey", status.alias("status"))


def sync_summary(requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per non-empty request: distinct keys asked, delivered, and failed (unknown keys included)."""
    asked = requested_keys(requests)
    delivered = receipts.where(F.col("ok")).select("request_id", "ukey").distinct().withColumn("_ok", F.lit(True))
    joined = asked.join(delivered, ["request_id", "ukey"], "left")
    counts = joined.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.coalesce(F.col("_ok"), F.lit(False))).alias("success_count"),
    )
    return counts.select(
        "request_id",
        "requested",
        "success_count",
        (F.col("requested") - F.col("success_count")).alias("fail_count"),
    )
