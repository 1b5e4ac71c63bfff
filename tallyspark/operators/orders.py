"""Order lines: conform every platform's export lines, classify them, count them.

The flagship is ``daily_metrics``: per batch, shop, SKU and order day, paid
lines and refunds before and after shipping. All shops and batches run in one
grouped plan; the counts are partial-aggregated before the shuffle, so a hot
shop or SKU costs one combined row per map task, not a skewed reducer.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    COMPLETED_MARK,
    DEFAULT_ALIAS_SHOP,
    DEFAULT_PROFILES,
    NO_CLAIM,
    REFUNDING,
    ROLE_ORDER,
    SKU_ALIASES,
    TRACKED_SKUS,
    UNCOMPLETED_MARKS,
    UNKNOWN_SKU,
    OrderProfiles,
)
from ..functions.dates import order_day
from ..functions.text import blank, scrub, scrub_cells
from .uploads import batch_plan

DETAIL_COLUMNS = [
    "batch_id",
    "row_no",
    "upload_id",
    "order_id",
    "platform",
    "shop_name",
    "sku_code",
    "order_status",
    "refund_status",
    "pay_time",
    "ship_time",
    "order_date_raw",
    "order_date",
    "update_at",
]

SNAPSHOT_KEYS = ["batch_id", "platform", "shop_name", "sku_code", "order_date"]
SNAPSHOT_COLUMNS = [
    "batch_id",
    "stat_date",
    "platform",
    "shop_name",
    "sku_code",
    "order_date",
    "paid_count",
    "pre_refund",
    "shipped_vol",
    "post_refund",
    "completed",
    "uncompleted",
    "pre_refund_rate",
    "post_refund_rate",
    "refund_rate",
]
COUNT_COLUMNS = ["paid_count", "shipped_vol", "pre_refund", "post_refund", "completed", "uncompleted"]


def scrub_export_cells(rows: DataFrame) -> DataFrame:
    """Every export line with each cell scrubbed; lists keep their length."""
    return rows.select("upload_id", "row_no", scrub_cells(F.col("cells")).alias("cells"))


def _alternation(codes) -> str:
    return "(" + "|".join(re.escape(c) for c in codes) + ")"


def sku_code(
    merchant_code: Column,
    product_name: Column,
    alias_rule: Column,
    skus=TRACKED_SKUS,
    aliases=SKU_ALIASES,
) -> Column:
    """Leftmost tracked code in the merchant code, else in the product name, else unknown.

    Under the alias rule the alias codes are searched too and mapped to their
    tracked code. The search is unanchored: '160509' holds 6050.
    """
    plain = _alternation(skus)
    with_alias = _alternation(list(skus) + list(aliases))

    def hit(text: Column) -> Column:
        found = F.when(alias_rule, F.regexp_extract(text, with_alias, 1)).otherwise(F.regexp_extract(text, plain, 1))
        return F.nullif(found, F.lit(""))

    # One element, so that the search runs once however often its result is looked at.
    code = F.array(F.coalesce(hit(merchant_code), hit(product_name), F.lit(UNKNOWN_SKU)))
    tracked = F.transform(code, lambda c: F.coalesce(*[F.when(c == alias, F.lit(target)) for alias, target in aliases.items()], c))
    return F.get(tracked, F.lit(0))


def _role_cell(role: str) -> Column:
    """A role's scrubbed cell; '-' when the upload has no column for it, '' past a short line."""
    pos = F.col(f"pos_{role}")
    return F.when(pos.isNull(), F.lit("-")).otherwise(scrub(F.get(F.col("cells"), pos - 1)))


def conform_orders(
    uploads: DataFrame,
    rows: DataFrame,
    shops: DataFrame,
    alias_shop: str = DEFAULT_ALIAS_SHOP,
    profiles: OrderProfiles = DEFAULT_PROFILES,
    skus=TRACKED_SKUS,
    aliases=SKU_ALIASES,
) -> DataFrame:
    """The order-line detail: one row per export line of every usable batch.

    Cells are bound by header name per upload, never by position across files.
    Repeated lines stay; each line counts once and quantity is ignored.
    The per-batch plan is manifest-sized; Spark's adaptive execution turns the
    join into a broadcast only when its measured size allows it, and splits a
    hot upload's lines across tasks otherwise.
    """
    return conform_lines(rows, batch_plan(uploads, rows, shops, alias_shop, profiles), skus, aliases)


def conform_lines(rows: DataFrame, plan: DataFrame, skus=TRACKED_SKUS, aliases=SKU_ALIASES) -> DataFrame:
    """Detail lines of the uploads named in a batch plan (see ``batch_plan``)."""
    lines = rows.select("upload_id", "row_no", "cells").join(plan, "upload_id")
    # Role cells are computed once; SKU and day are derived from those columns.
    cells = lines.select(
        "batch_id",
        "row_no",
        "upload_id",
        F.col("platform_name").alias("platform"),
        "shop_name",
        "alias_rule",
        F.col("measured_at").alias("update_at"),
        *[_role_cell(role).alias(role) for role in ROLE_ORDER],
    )
    return cells.select(
        "batch_id",
        "row_no",
        "upload_id",
        "order_id",
        "platform",
        "shop_name",
        sku_code(F.col("merchant_code"), F.col("product_name"), F.col("alias_rule"), skus, aliases).alias("sku_code"),
        "order_status",
        "refund_status",
        "pay_time",
        "ship_time",
        F.col("order_time").alias("order_date_raw"),
        order_day(F.col("order_time")).alias("order_date"),
        "update_at",
    )


def attribute_sku(detail: DataFrame) -> DataFrame:
    return detail.select("batch_id", "row_no", "sku_code")


def normalize_order_dates(detail: DataFrame) -> DataFrame:
    return detail.select("batch_id", "row_no", "order_date_raw", "order_date")


def reportable_orders(detail: DataFrame, skus=TRACKED_SKUS, shop: str | None = None, batch: str | None = None) -> DataFrame:
    """Lines that feed metrics: tracked SKUs with a readable order day."""
    out = detail.where(F.col("sku_code").isin(list(skus)) & F.col("order_date").isNotNull())
    if shop is not None:
        out = out.where(F.col("shop_name") == shop)
    if batch is not None:
        out = out.where(F.col("batch_id") == batch)
    return out


def order_flags(refunding=REFUNDING, no_claim=NO_CLAIM) -> dict:
    """The six line classes as boolean expressions over a detail row."""
    status = F.coalesce(F.col("refund_status"), F.lit(""))
    paid = ~blank(F.col("pay_time"))
    shipped = ~blank(F.col("ship_time"))
    no_claim_c = status.isin(list(no_claim))
    order_status = F.coalesce(F.col("order_status"), F.lit(""))
    uncompleted_mark = F.lit(False)
    for mark in UNCOMPLETED_MARKS:
        uncompleted_mark = uncompleted_mark | order_status.contains(mark)
    return {
        "is_paid": paid,
        "is_unshipped": paid & ~shipped,
        "is_pre_refund": paid & ~shipped & status.isin(list(refunding)),
        "is_post_refund": paid & shipped & ~no_claim_c,
        "is_completed": paid & no_claim_c & order_status.contains(COMPLETED_MARK),
        "is_uncompleted": paid & no_claim_c & uncompleted_mark,
    }


def classify_orders(reportable: DataFrame, refunding=REFUNDING, no_claim=NO_CLAIM) -> DataFrame:
    flags = order_flags(refunding, no_claim)
    return reportable.select("batch_id", "row_no", *[c.alias(n) for n, c in flags.items()])


def daily_metrics(reportable: DataFrame, refunding=REFUNDING, no_claim=NO_CLAIM) -> DataFrame:
    """Snapshot rows: six line counts and three rates per batch, shop, SKU and day.

    Rates are NULL when nothing is paid; the total rate is the sum of the two
    quotients. A group of only unpaid lines still gives a row of zeros.
    """
    flags = order_flags(refunding, no_claim)
    counts = reportable.groupBy(
        "batch_id", F.col("update_at").alias("stat_date"), "platform", "shop_name", "sku_code", "order_date"
    ).agg(
        F.count_if(flags["is_paid"]).alias("paid_count"),
        F.count_if(flags["is_pre_refund"]).alias("pre_refund"),
        F.count_if(flags["is_post_refund"]).alias("post_refund"),
        F.count_if(flags["is_completed"]).alias("completed"),
        F.count_if(flags["is_uncompleted"]).alias("uncompleted"),
    )
    paid = F.col("paid_count").cast("double")
    pre_rate = F.when(F.col("paid_count") > 0, F.col("pre_refund") / paid)
    post_rate = F.when(F.col("paid_count") > 0, F.col("post_refund") / paid)
    return counts.select(
        "batch_id",
        "stat_date",
        "platform",
        "shop_name",
        "sku_code",
        "order_date",
        "paid_count",
        "pre_refund",
        (F.col("paid_count") - F.col("pre_refund")).alias("shipped_vol"),
        "post_refund",
        "completed",
        "uncompleted",
        pre_rate.alias("pre_refund_rate"),
        post_rate.alias("post_refund_rate"),
        (pre_rate + post_rate).alias("refund_rate"),
    )


def latest_order_state(detail: DataFrame) -> DataFrame:
    """Keep each order's lines only from the newest batch that lists it.

    The newest batch per (platform, shop, order id) is a window maximum over
    that order's lines, which are bounded by the uploads that list the order.
    Lines with a blank order id are all kept: each is an order of its own.
    """
    alone = F.when(blank(F.col("order_id")), F.struct("batch_id", "row_no"))
    order = Window.partitionBy("platform", "shop_name", "order_id", alone)
    batch = F.struct("update_at", "batch_id")
    return detail.withColumn("_newest", F.max(batch).over(order)).where(F.col("_newest") == batch).select(*DETAIL_COLUMNS)
