"""The delivery job: build each request's outbox, deliver, store receipts, mark videos synced, report counts.

Delivery goes through a caller-supplied ``sender(ukey, share_url) -> (ok, error)``
run inside tasks, so sends are spread over executors and one failure never stops
the rest. Task retries make delivery at-least-once; the sender receives the video
key as its idempotency key, so the outside table can refuse a second copy.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sync as S
from ..session import shared_dir, ship_package
from . import schemas
from .store import content_name, read_table, replace_table, table_path, write_partitions

OUTBOX = "sync_outbox"
RECEIPTS = "delivery_receipts"
SYNCED = "synced_videos"

ATTEMPT_SCHEMA = "request_id bigint, ukey string, attempted_at timestamp_ntz, ok boolean, error string"

Sender = Callable[[str, str | None], tuple]
# Turns the rows to send into receipts, one for each attempt.
Delivery = Callable[[DataFrame], DataFrame]


def accept_all(ukey: str, share_url: str) -> tuple:
    """A sender that records every delivery as done without contacting anything."""
    return True, None


def deliver_outbox(outbox: DataFrame, sender: Sender = accept_all) -> DataFrame:
    """Send each 'send' row's link (an empty link is sent with no fields); one receipt per attempt.

    All requests for a video meet in one task, in order of time: once the video is
    delivered, later requests do not send it again; after a failure they try anew.
    """

    def attempts(batches):
        done = None
        for pdf in batches:
            made = []
            for request_id, ukey, link in zip(pdf["request_id"], pdf["ukey"], pdf["share_url"]):
                if ukey == done:
                    continue
                try:
                    ok, error = sender(ukey, link if isinstance(link, str) and link else None)
                except Exception as exc:
                    ok, error = False, f"{type(exc).__name__}: {exc}"
                done = ukey if ok else done
                made.append((request_id, ukey, pd.Timestamp.now(), bool(ok), None if ok else str(error)))
            yield pd.DataFrame(made, columns=["request_id", "ukey", "attempted_at", "ok", "error"])

    ship_package(outbox.sparkSession)
    sends = outbox.where(F.col("status") == "send").select("ukey", "requested_at", "request_id", "share_url")
    return sends.repartition("ukey").sortWithinPartitions("ukey", "requested_at", "request_id").mapInPandas(attempts, ATTEMPT_SCHEMA)


def outbox_with_links(requests: DataFrame, receipts: DataFrame, library: DataFrame, all_requests: DataFrame | None = None) -> DataFrame:
    decided = S.sync_outbox(requests, receipts, library, all_requests)
    return decided.join(library.select("ukey", "share_url"), "ukey", "left").join(requests.select("request_id", "requested_at"), "request_id")


def recorded_answers(receipts: DataFrame) -> Delivery:
    """A delivery whose answers are known already: the receipts of the rows to send."""
    return lambda sends: receipts.join(sends.where("status = 'send'").select("request_id", "ukey"), ["request_id", "ukey"], "left_semi")


def record_receipts(spark: SparkSession, receipts: DataFrame, warehouse: str) -> None:
    """Store receipts that are not stored yet, by ``receipt_id``; earlier ones are never touched."""
    shared_dir(spark)
    known = stored_receipts(spark, warehouse).select("receipt_id")
    new = receipts.dropDuplicates(["receipt_id"]).join(known, "receipt_id", "left_anti").checkpoint()
    named = new.select("receipt_id", *[c.split()[0] for c in ATTEMPT_SCHEMA.split(", ")], F.lit(content_name(new, "receipt_id")).alias("load_id"))
    write_partitions(named, table_path(warehouse, RECEIPTS), key="load_id")


def sync_videos(spark: SparkSession, requests: DataFrame, library: DataFrame, warehouse: str, deliver: Delivery = deliver_outbox) -> DataFrame:
    """Deliver what the requests ask for and what no request has delivered before; return the counts per request.

    Stores a receipt for every attempt, the outbox with each request's decisions,
    and which videos are synced since when. The outbox of other requests stays. Running the same requests again
    sends only what failed. ``deliver`` is :func:`deliver_outbox`, with the caller's sender.
    """
    shared_dir(spark)
    earlier = read_table(spark, table_path(warehouse, OUTBOX), schemas.struct(spark, schemas.SYNC_OUTBOX)).select("request_id", "requested_at")
    times = earlier.unionByName(requests.select("request_id", "requested_at")).distinct().checkpoint()
    before = stored_receipts(spark, warehouse)
    outbox = outbox_with_links(requests, before, library, times)
    # The checkpoint runs the delivery, once; all that follows reads its receipts.
    receipts = deliver(outbox.join(before.where("ok"), ["request_id", "ukey"], "left_anti")).checkpoint()
    if "receipt_id" not in receipts.columns:
        receipts = receipts.withColumn("receipt_id", F.xxhash64("request_id", "ukey", "attempted_at"))
    record_receipts(spark, receipts, warehouse)
    stored = stored_receipts(spark, warehouse)
    decided = outbox_with_links(requests, stored, library, times).withColumn("load_id", F.lit(content_name(requests, "request_id")))
    write_partitions(decided.select(*schemas.struct(spark, schemas.SYNC_OUTBOX).names), table_path(warehouse, OUTBOX), key="load_id")
    replace_table(stored.where("ok").groupBy("ukey").agg(F.min("attempted_at").alias("synced_at")), table_path(warehouse, SYNCED))
    return S.sync_summary(requests, stored)


def stored_receipts(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, table_path(warehouse, RECEIPTS), schemas.struct(spark, schemas.DELIVERY_RECEIPTS))


def synced_library(spark: SparkSession, library: DataFrame, warehouse: str) -> DataFrame:
    """The library with ``synced`` and ``synced_at`` from the last delivery run."""
    state = read_table(spark, table_path(warehouse, SYNCED), schemas.struct(spark, schemas.SYNCED_VIDEOS))
    return library.join(state, "ukey", "left").withColumn("synced", F.col("synced_at").isNotNull())
