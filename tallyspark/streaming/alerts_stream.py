"""Refund alerts as uploads arrive: one alert when a shop, SKU and order day first exceeds its limit.

The stream stores each arriving upload like the upload stream does, then looks at
the snapshots of the batches that arrived. Alerts are kept in one partition for
each micro-batch, which holds only days without an earlier alert: a replayed
micro-batch writes the same partition again, and no other is ever touched, so a
stop at any point neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_ALIAS_SHOP
from ..operators import reports as R
from ..plans import schemas
from ..plans.orders_job import stored_arrivals, stored_snapshots
from ..plans.store import read_table, table_path, write_partitions
from .uploads_stream import start_upload_stream

ALERTS = "refund_alerts"
ALERT_COLUMNS = [*R.DAY_KEYS, "batch_id", "total_pct", "threshold", "alerted_at"]


def _alert_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, table_path(warehouse, ALERTS), schemas.struct(spark, schemas.REFUND_ALERTS))


def _first_alerts(alerts: DataFrame) -> DataFrame:
    rest = [c for c in ALERT_COLUMNS if c not in (*R.DAY_KEYS, "alerted_at")]
    first = alerts.groupBy(*R.DAY_KEYS).agg(F.min(F.struct("alerted_at", "upload_id", *rest)).alias("_a"))
    return first.select(*R.DAY_KEYS, *[F.col(f"_a.{c}").alias(c) for c in (*rest, "alerted_at", "upload_id")])


def stored_alerts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every alert once. Should a batch have come to the stream before one that arrived earlier, the earlier one holds."""
    return _first_alerts(_alert_rows(spark, warehouse)).select(*ALERT_COLUMNS)


def raise_alerts(spark: SparkSession, uploads: DataFrame, warehouse: str, load_id: str, alias_shop: str = DEFAULT_ALIAS_SHOP) -> None:
    """Store the alerts that the given uploads' batches raise first; the batches have to be stored before."""
    # Named one by one, so that only these batches' folders are read.
    arrived = F.col("batch_id").isin([r.batch_id for r in uploads.select("batch_id").distinct().collect()])
    arrivals = stored_arrivals(spark, warehouse).where(arrived)
    rows = R.snapshot_report(stored_snapshots(spark, warehouse).where(arrived))
    threshold, is_alert = R.alert_rule(*map(F.col, ("platform", "shop_name", "sku_code", "total_pct")), alias_shop)
    raised = _first_alerts(rows.withColumn("threshold", threshold).where(is_alert).join(arrivals, "batch_id"))
    earlier = _first_alerts(_alert_rows(spark, warehouse).where(F.col("load_id") != load_id))
    known = earlier.select(*R.DAY_KEYS, F.struct("alerted_at", "upload_id").alias("_known"))
    new = raised.join(known, R.DAY_KEYS, "left").where(F.col("_known").isNull() | (F.struct("alerted_at", "upload_id") < F.col("_known")))
    write_partitions(new.select(*ALERT_COLUMNS, "upload_id", F.lit(load_id).alias("load_id")), table_path(warehouse, ALERTS), key="load_id")


def stream_refund_alerts(
    spark: SparkSession, landing: str, lines: str, shops: DataFrame, warehouse: str, checkpoint: str, files_per_batch: int = 64
) -> DataFrame:
    """Consume every manifest now in the landing folder, then return the alerts raised so far."""

    def alert(arrived: DataFrame, epoch_id: int) -> None:
        raise_alerts(spark, arrived, warehouse, f"epoch-{epoch_id:08d}")

    start_upload_stream(spark, landing, lines, shops, warehouse, checkpoint, files_per_batch, then=alert).awaitTermination()
    return stored_alerts(spark, warehouse)
