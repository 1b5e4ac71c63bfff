"""How likely an order still under way is to end in a refund, learned from how earlier orders ended."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank
from ..session import shared_dir
from .orders import order_flags

ORDER = ["platform", "shop_name", "order_id", "sku_code"]
TRAITS = ["seller", "sku", "waiting", "claim", "status", "age"]


def halfway(detail: DataFrame) -> dt.datetime | None:
    """The middle between the first and the last upload's time of measuring."""
    first, last = detail.agg(F.min("update_at"), F.max("update_at")).first()
    return None if first is None else first + (last - first) / 2


def order_listings(reportable: DataFrame) -> DataFrame:
    """One row per order, SKU and batch that lists it: how far it has come, and the traits that a model may use."""
    flags = order_flags()
    days = F.date_diff(F.to_date("update_at"), F.min("order_date"))
    return reportable.where(~blank(F.col("order_id"))).groupBy(*ORDER, "update_at", "batch_id").agg(
        F.max(flags["is_uncompleted"]).alias("open"),
        F.max(flags["is_pre_refund"] | flags["is_post_refund"]).alias("refunded"),
        F.min(flags["is_completed"]).alias("completed"),
        F.concat_ws("/", "platform", "shop_name").alias("seller"),
        F.col("sku_code").alias("sku"),
        F.max(flags["is_unshipped"]).cast("string").alias("waiting"),
        F.coalesce(F.max("refund_status"), F.lit("")).alias("claim"),
        F.coalesce(F.max("order_status"), F.lit("")).alias("status"),
        F.floor(F.log2(F.greatest(days, F.lit(0)) + 1)).cast("string").alias("age"),
    )


def outcome(listing: Column) -> Column:
    return F.when(listing["refunded"], "refunded").when(listing["completed"], "completed").when(listing.isNotNull(), "open")


def refund_risk(reportable: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """Score every order that is under way at ``as_of``: ``platform, shop_name, order_id, sku_code, refund_risk, outcome``.

    The model learns from orders that were under way in an early upload and had
    ended, refunded or completed, in their newest upload up to ``as_of``; nothing
    measured later takes part. ``outcome`` is what later uploads show, null where
    none lists the order. Where no or only one way to end is known, all orders get
    the same risk. Orders without an id are left out.
    """
    listing = F.struct("update_at", "batch_id", "open", "refunded", "completed", *TRAITS)
    known = F.lit(False) if as_of is None else F.col("update_at") <= F.lit(as_of)
    orders = order_listings(reportable).groupBy(*ORDER).agg(
        F.min(F.when(known & F.col("open"), listing)).alias("early"),
        F.max(F.when(known, listing)).alias("now"),
        F.max(F.when(~known, listing)).alias("later"),
    )
    # Counting the ends, learning and scoring each read the orders; stored, they are gathered from the lines once.
    shared_dir(reportable.sparkSession)
    orders = orders.checkpoint()
    ended = orders.where("early.open and not now.open").withColumn("end", outcome(F.col("now"))).where("end <> 'open'")
    ended = ended.select("early.*", (F.col("end") == "refunded").cast("double").alias("label"))
    under_way = orders.where("now.open").select(*ORDER, outcome(F.col("later")).alias("outcome"), F.struct(*[f"now.{t}" for t in TRAITS]).alias("traits"))
    refunds, all_ended = ended.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if 0 < refunds < all_ended:
        hashed = FeatureHasher(inputCols=TRAITS, outputCol="features", numFeatures=1 << 14)
        model = Pipeline(stages=[hashed, LogisticRegression(regParam=0.01, maxIter=30)]).fit(ended)
        scored = model.transform(under_way.select("*", "traits.*"))
        risk = vector_to_array("probability")[1]
    else:
        scored, risk = under_way, F.lit((refunds + 1) / (all_ended + 2))
    return scored.select(*ORDER, risk.alias("refund_risk"), "outcome")
