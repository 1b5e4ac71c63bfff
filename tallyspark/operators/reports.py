"""Refund reports over stored snapshots: newest per day, weekly folding, history and labels.

Snapshot tables are small next to order lines (one row per batch, shop, SKU
and day), and every window here is partitioned by (platform, shop, SKU) or
finer, so a section never exceeds its own days times its uploads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    ALERT_ALIAS_THRESHOLD,
    ALERT_DEFAULT_THRESHOLD,
    ALERT_SKU,
    DEFAULT_ALIAS_SHOP,
    FAIL_LABEL,
    FOLD_SEPARATOR,
    PASS_LABEL,
    PLATFORM_NAMES,
    PRE_REFUND_LIMIT,
    SETTLED_UNCOMPLETED_SHARE,
)
from ..functions.numbers import pct, rate_pct
from .orders import COUNT_COLUMNS, SNAPSHOT_COLUMNS
from .ranking import global_row_number

DAY_KEYS = ["platform", "shop_name", "sku_code", "order_date"]
SECTION_KEYS = ["platform", "shop_name", "sku_code"]

REPORT_COLUMNS = [
    "platform",
    "shop_name",
    "sku_code",
    "order_date",
    "batch_id",
    "paid_count",
    "shipped_vol",
    "pre_refund",
    "post_refund",
    "completed",
    "uncompleted",
    "pre_pct",
    "post_pct",
    "total_pct",
    "update_time",
]

FOLDED_COLUMNS = [
    "platform",
    "shop_name",
    "sku_code",
    "period_start",
    "period_end",
    "period_label",
    "paid_count",
    "shipped_vol",
    "pre_refund",
    "post_refund",
    "completed",
    "uncompleted",
    "pre_pct",
    "post_pct",
    "total_pct",
    "update_time",
    "is_converged",
]


def _newest_first() -> list[Column]:
    return [F.col("stat_date").desc(), F.col("batch_id").desc()]


def latest_snapshots(snapshots: DataFrame, shop: str | None = None, day=None) -> DataFrame:
    """The newest snapshot (greatest stat_date, then batch_id) per shop, SKU and day.

    Filters on shop and day are applied before the window so that they reach
    the scan; Spark plans the top-1 as a per-partition group limit.
    """
    if shop is not None:
        snapshots = snapshots.where(F.col("shop_name") == shop)
    if day is not None:
        snapshots = snapshots.where(F.col("order_date") == F.lit(day).cast("date"))
    w = Window.partitionBy(*DAY_KEYS).orderBy(*_newest_first())
    return (
        snapshots.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*SNAPSHOT_COLUMNS)
    )


def snapshot_report(snapshots: DataFrame) -> DataFrame:
    """Snapshots as report rows: counts copied, rates as 2-place percentages."""
    return snapshots.select(
        "platform",
        "shop_name",
        "sku_code",
        "order_date",
        "batch_id",
        *[F.col(c) for c in COUNT_COLUMNS],
        rate_pct(F.col("pre_refund_rate")).alias("pre_pct"),
        rate_pct(F.col("post_refund_rate")).alias("post_pct"),
        rate_pct(F.col("refund_rate")).alias("total_pct"),
        F.col("stat_date").alias("update_time"),
    )


def latest_report_rows(snapshot_rows: DataFrame) -> DataFrame:
    """The newest row per shop, SKU and day of snapshots already in report form.

    Equal to ``snapshot_report(latest_snapshots(...))``; taking it from the
    report form lets a job that also needs every snapshot (the history) share
    one computation of the snapshots.
    """
    w = Window.partitionBy(*DAY_KEYS).orderBy(F.col("update_time").desc(), F.col("batch_id").desc())
    return snapshot_rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _week_start(day: Column) -> Column:
    return F.date_trunc("week", day).cast("date")


def settled_weeks(report: DataFrame, threshold: float = SETTLED_UNCOMPLETED_SHARE) -> DataFrame:
    """Per section and ISO week (Monday start): days, totals, uncompleted share, settled."""
    weeks = report.groupBy(*SECTION_KEYS, _week_start(F.col("order_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("paid_count").cast("bigint").alias("paid_count"),
        F.sum("uncompleted").cast("bigint").alias("uncompleted"),
    )
    share = F.when(F.col("paid_count") > 0, F.col("uncompleted") / F.col("paid_count").cast("double"))
    return weeks.withColumn("uncompleted_share", share).withColumn(
        "settled", F.coalesce((F.col("paid_count") > 0) & (F.col("uncompleted_share") < threshold), F.lit(False))
    ).where(F.col("week_start").isNotNull())


def _fold(report: DataFrame, period: Column, fold_when: Column) -> DataFrame:
    """Fold rows whose period qualifies into one row per section and period.

    ``period`` names the bucket a day belongs to; ``fold_when`` is evaluated
    over the bucket's window and says whether the bucket folds. Days that do not
    fold are buckets of their own, so one aggregate gives both kinds of rows.
    """
    tagged = report.withColumn("_period", period).withColumn("_fold", F.coalesce(fold_when, F.lit(False)))
    rows = tagged.groupBy(*SECTION_KEYS, "_period", "_fold", F.when(~F.col("_fold"), F.col("order_date")).alias("_day")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS],
        *[F.max(c).alias(f"_{c}") for c in ("pre_pct", "post_pct", "total_pct")],
        F.min("order_date").alias("period_start"),
        F.max("order_date").alias("period_end"),
        F.max(F.struct("order_date", "update_time"))["update_time"].alias("update_time"),
    )
    first, last = (F.date_format(c, "yyyy-MM-dd") for c in ("period_start", "period_end"))

    def percentage(name: str, refunds: Column) -> Column:
        return F.when(F.col("_fold"), pct(refunds, F.col("paid_count"))).otherwise(F.col(f"_{name}")).alias(name)

    return rows.select(
        *SECTION_KEYS,
        "period_start",
        "period_end",
        F.when(F.col("period_start") == F.col("period_end"), first).otherwise(F.concat(first, F.lit(FOLD_SEPARATOR), last)).alias("period_label"),
        *COUNT_COLUMNS,
        percentage("pre_pct", F.col("pre_refund")),
        percentage("post_pct", F.col("post_refund")),
        percentage("total_pct", F.col("pre_refund") + F.col("post_refund")),
        "update_time",
        F.col("_fold").alias("is_converged"),
    )


def _settled(threshold: float) -> Column:
    w = Window.partitionBy(*SECTION_KEYS, "_period")
    paid, open_lines = F.sum("paid_count").over(w), F.sum("uncompleted").over(w)
    return F.col("_period").isNotNull() & (paid > 0) & ((open_lines / paid.cast("double")) < threshold)


def converge_weeks(report: DataFrame, threshold: float = SETTLED_UNCOMPLETED_SHARE) -> DataFrame:
    """Fold each settled ISO week into one row; days of open weeks stay single.

    A week settles when something is paid and under 1% of it is uncompleted
    (exactly 1% stays open). Per section the six totals are preserved. A row
    without a readable day never folds.
    """
    return _fold(report, _week_start(F.col("order_date")), _settled(threshold))


def fold_half_month(
    report: DataFrame,
    platforms=(PLATFORM_NAMES["pinduoduo"],),
    threshold: float = SETTLED_UNCOMPLETED_SHARE,
) -> DataFrame:
    """For chosen platforms fold days 1-14 of each month, settled or not; others fold weekly."""
    chosen = F.col("platform").isin(list(platforms))
    early = F.dayofmonth("order_date") <= 14
    half = F.when(early, F.trunc("order_date", "month")).otherwise(F.col("order_date"))
    period = F.when(chosen, half).otherwise(_week_start(F.col("order_date")))
    return _fold(report, period, F.when(chosen, early).otherwise(_settled(threshold)))


def global_refund_report(report_rows: DataFrame, shop: str | None = None, threshold: float = SETTLED_UNCOMPLETED_SHARE) -> DataFrame:
    """Newest snapshot per shop, SKU and day, settled weeks folded; one shop or all."""
    if shop is not None:
        report_rows = report_rows.where(F.col("shop_name") == shop)
    return converge_weeks(report_rows, threshold)


def snapshot_movement(snapshots: DataFrame) -> DataFrame:
    """How each day's counts and refund rate moved since the previous upload of it."""
    w = Window.partitionBy(*DAY_KEYS).orderBy("stat_date", "batch_id")
    prev = F.lag(F.struct("batch_id", "paid_count", "pre_refund", "post_refund", "completed", "uncompleted", "refund_rate")).over(w)
    s = snapshots.withColumn("_prev", prev)
    return s.select(
        "batch_id",
        "platform",
        "shop_name",
        "sku_code",
        "order_date",
        "stat_date",
        F.col("_prev.batch_id").alias("prev_batch_id"),
        (F.col("paid_count") - F.col("_prev.paid_count")).alias("d_paid"),
        (F.col("pre_refund") - F.col("_prev.pre_refund")).alias("d_pre_refund"),
        (F.col("post_refund") - F.col("_prev.post_refund")).alias("d_post_refund"),
        (F.col("completed") - F.col("_prev.completed")).alias("d_completed"),
        (F.col("uncompleted") - F.col("_prev.uncompleted")).alias("d_uncompleted"),
        (F.col("refund_rate") - F.col("_prev.refund_rate")).alias("d_refund_rate"),
    )


def order_batch_list(snapshots: DataFrame) -> DataFrame:
    """Batches that produced snapshots, newest first, with their count of order days."""
    batches = snapshots.groupBy("batch_id").agg(
        F.max("shop_name").alias("shop_name"),
        F.max("stat_date").alias("stat_date"),
        F.count_distinct("order_date").alias("date_count"),
    )
    return global_row_number(batches, [F.col("stat_date").desc(), F.col("batch_id").desc()], "rank")


def rollback_preview(snapshots: DataFrame, batch_ids) -> DataFrame:
    """Latest snapshots as they would be without the chosen batches.

    ``batch_ids`` is a non-empty list of ids, or a column expression naming one
    batch (such as a scalar subquery for the newest batch).
    """
    if isinstance(batch_ids, Column):
        return latest_snapshots(snapshots.where(F.col("batch_id") != batch_ids))
    ids = list(batch_ids or [])
    if not ids:
        raise ValueError("batch_ids must name at least one batch")
    return latest_snapshots(snapshots.where(~F.col("batch_id").isin(ids)))


def _failing(latest: DataFrame, limit: float) -> Column:
    return rate_pct(F.col("pre_refund_rate")) > limit


def abnormal_orders(
    latest: DataFrame,
    classified_lines: DataFrame,
    day=None,
    scope: str = "batch",
    limit: float = PRE_REFUND_LIMIT,
) -> DataFrame:
    """Pre-ship refund lines behind every failing shop, SKU and day (long form).

    ``classified_lines`` are detail rows with an ``is_pre_refund`` flag. With
    scope 'batch' only the failing snapshot's own batch counts, with 'all'
    every upload does. Failing rows are few per day and SKU, and the join is on
    the full day key, so no single key fans out more than its own lines.
    """
    if scope not in ("batch", "all"):
        raise ValueError("scope must be 'batch' or 'all'")
    failing = latest.where(_failing(latest, limit))
    if day is not None:
        day = day if isinstance(day, Column) else F.lit(day).cast("date")
        failing = failing.where(F.col("order_date") == day)
    keys = DAY_KEYS + (["batch_id"] if scope == "batch" else [])
    lines = classified_lines.where(F.col("is_pre_refund") & ~F.col("order_id").isin("", "-"))
    if day is not None:
        lines = lines.where(F.col("order_date") == day)
    picked = lines.join(failing.select(*keys).distinct(), keys, "left_semi")
    return picked.select(*DAY_KEYS, "batch_id", "row_no", "order_id")


def daily_scorecard(
    latest: DataFrame,
    classified_lines: DataFrame,
    day=None,
    limit: float = PRE_REFUND_LIMIT,
) -> DataFrame:
    """Score the newest snapshots of one order day, or of all, against the pre-ship refund limit.

    Failing rows list their offending order ids (from their own batch, sorted,
    one entry per line); passing rows list none. The lists are bounded by one
    shop's pre-ship refunds on one day and SKU.
    """
    if day is not None and not isinstance(day, Column):
        day = F.lit(day).cast("date")
    day_rows = latest if day is None else latest.where(F.col("order_date") == day)
    scored = day_rows.select(
        *DAY_KEYS,
        "batch_id",
        "paid_count",
        "shipped_vol",
        "pre_refund",
        rate_pct(F.col("pre_refund_rate")).alias("pre_pct"),
        F.greatest(F.lit(0), F.col("paid_count") - F.col("shipped_vol") - F.col("pre_refund"))
        .cast("bigint")
        .alias("pending"),
    ).withColumn("verdict", F.when(F.col("pre_pct") <= limit, PASS_LABEL).otherwise(FAIL_LABEL))
    ids = (
        abnormal_orders(day_rows, classified_lines, day=day, limit=limit)
        .groupBy(*DAY_KEYS, "batch_id")
        .agg(F.sort_array(F.collect_list("order_id")).alias("ids"))
    )
    out = scored.join(ids, DAY_KEYS + ["batch_id"], "left")
    listed = F.when(F.col("verdict") == FAIL_LABEL, F.coalesce("ids", F.array().cast("array<string>"))).otherwise(
        F.array().cast("array<string>")
    )
    return out.select(
        *DAY_KEYS,
        "batch_id",
        "paid_count",
        "shipped_vol",
        "pre_refund",
        "pre_pct",
        "pending",
        "verdict",
        listed.alias("abnormal_order_ids"),
        F.size(listed).cast("int").alias("abnormal_count"),
    )


def alert_rule(
    platform: Column,
    shop_name: Column,
    sku_code: Column,
    total_pct: Column,
    alias_shop: str = DEFAULT_ALIAS_SHOP,
):
    """(threshold, is_alert): the alias shop alerts over 60%, others over 45%, SKU 6050 only."""
    alias = platform.contains(PLATFORM_NAMES["douyin"]) & shop_name.contains(alias_shop)
    threshold = F.when(alias, F.lit(ALERT_ALIAS_THRESHOLD)).otherwise(F.lit(ALERT_DEFAULT_THRESHOLD))
    is_alert = F.coalesce(sku_code.contains(ALERT_SKU) & (total_pct > threshold), F.lit(False))
    return threshold, is_alert


def refund_alerts(report: DataFrame, alias_shop: str = DEFAULT_ALIAS_SHOP) -> DataFrame:
    threshold, is_alert = alert_rule(
        F.col("platform"), F.col("shop_name"), F.col("sku_code"), F.col("total_pct"), alias_shop
    )
    return report.select(
        *SECTION_KEYS, "period_start", "total_pct", threshold.alias("threshold"), is_alert.alias("is_alert")
    )


HISTORY_COLUMNS = [
    "platform",
    "shop_name",
    "sku_code",
    "period_start",
    "period_end",
    "period_label",
    "is_converged",
    "snapshot_seq",
    "batch_id",
    "paid_count",
    "shipped_vol",
    "pre_refund",
    "post_refund",
    "completed",
    "uncompleted",
    "pre_pct",
    "post_pct",
    "total_pct",
    "update_time",
]


def report_history(report: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """Expand each open day of the report into all its snapshots, oldest first.

    ``snapshot_rows`` is every snapshot in report form. Folded weeks stay one
    row; an open day without snapshots stays itself.
    """
    folded = report.where("is_converged").select(
        *SECTION_KEYS,
        "period_start",
        "period_end",
        "period_label",
        "is_converged",
        F.lit(1).alias("snapshot_seq"),
        F.lit(None).cast("string").alias("batch_id"),
        *COUNT_COLUMNS,
        "pre_pct",
        "post_pct",
        "total_pct",
        "update_time",
    )
    open_days = report.where(~F.col("is_converged")).select(
        *SECTION_KEYS,
        "period_start",
        "period_end",
        "period_label",
        "is_converged",
        *[F.col(c).alias(f"_r_{c}") for c in COUNT_COLUMNS + ["pre_pct", "post_pct", "total_pct", "update_time"]],
    )
    snaps = snapshot_rows.select(
        *SECTION_KEYS,
        F.col("order_date").alias("period_start"),
        "batch_id",
        *COUNT_COLUMNS,
        "pre_pct",
        "post_pct",
        "total_pct",
        "update_time",
    )
    seq_w = Window.partitionBy(*SECTION_KEYS, "period_start").orderBy("update_time", "batch_id")
    expanded = open_days.join(snaps, SECTION_KEYS + ["period_start"], "left")
    matched = F.col("batch_id").isNotNull() | F.col("update_time").isNotNull()
    expanded = expanded.select(
        *SECTION_KEYS,
        "period_start",
        "period_end",
        "period_label",
        "is_converged",
        F.when(matched, F.row_number().over(seq_w)).otherwise(F.lit(1)).cast("int").alias("snapshot_seq"),
        "batch_id",
        *[F.when(matched, F.col(c)).otherwise(F.col(f"_r_{c}")).alias(c) for c in COUNT_COLUMNS],
        *[
            F.when(matched, F.col(c)).otherwise(F.col(f"_r_{c}")).alias(c)
            for c in ["pre_pct", "post_pct", "total_pct", "update_time"]
        ],
    )
    return folded.select(*HISTORY_COLUMNS).unionByName(expanded.select(*HISTORY_COLUMNS))


def flagged_refund_report(history: DataFrame, alias_shop: str = DEFAULT_ALIAS_SHOP) -> DataFrame:
    _, is_alert = alert_rule(F.col("platform"), F.col("shop_name"), F.col("sku_code"), F.col("total_pct"), alias_shop)
    return history.select(*SECTION_KEYS, "period_start", "snapshot_seq", "total_pct", is_alert.alias("is_alert"))


def label_report(history: DataFrame) -> DataFrame:
    """Short date and measured-time labels and the pending count per history row."""
    rows_in_day = F.count(F.lit(1)).over(Window.partitionBy(*SECTION_KEYS, "period_start"))
    date_label = F.when(
        F.col("is_converged"),
        F.concat(F.date_format("period_start", "M/d"), F.lit("-"), F.date_format("period_end", "M/d")),
    ).otherwise(F.date_format("period_start", "M/d"))
    time_label = (
        F.when(F.col("update_time").isNull(), F.lit(None).cast("string"))
        .when(F.col("is_converged"), F.date_format("update_time", "M/d"))
        .when(rows_in_day > 1, F.date_format("update_time", "M/d H:mm"))
        .otherwise(F.date_format("update_time", "M/d"))
    )
    return history.select(
        *SECTION_KEYS,
        "period_start",
        "snapshot_seq",
        date_label.alias("date_label"),
        time_label.alias("time_label"),
        F.greatest(F.lit(0), F.col("paid_count") - F.col("shipped_vol") - F.col("pre_refund"))
        .cast("bigint")
        .alias("pending"),
    )


def report_layout(history: DataFrame) -> DataFrame:
    """Group and row numbers of each history row within its report section."""
    section = Window.partitionBy(*SECTION_KEYS)
    group = Window.partitionBy(*SECTION_KEYS, "period_start")
    h = history.withColumn("group_no", F.dense_rank().over(section.orderBy("period_start")).cast("int"))
    h = h.withColumn("group_size", F.count(F.lit(1)).over(group).cast("int"))
    h = h.withColumn(
        "section_rows",
        (F.count(F.lit(1)).over(section) + F.max("group_no").over(section)).cast("int"),
    )
    return h.select(
        *SECTION_KEYS,
        "period_start",
        "snapshot_seq",
        "group_no",
        F.col("snapshot_seq").alias("row_no"),
        "group_size",
        "section_rows",
    )
