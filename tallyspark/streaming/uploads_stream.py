"""Streaming order uploads: each arriving manifest file is processed whole with its lines.

Manifests (order_uploads rows) arrive as Parquet files in a landing folder.
Each micro-batch hands its manifests to the same ``process_uploads`` as the
batch job, which merges verdicts with the stored audit, so the outcome does
not depend on arrival order or micro-batch boundaries. There is no
watermark: a late upload is processed like any other and adds snapshots.
Progress lives in the checkpoint folder; a restarted query resumes there, and
a replayed micro-batch rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.orders_job import process_uploads, stored_snapshots
from ..plans.store import read_table
from ..sources.tables import ORDER_EXPORT_ROWS, SCHEMAS

MANIFEST_SCHEMA = (
    "upload_id bigint, batch_id string, platform string, shop_name string, measured_at timestamp_ntz, "
    "received_at timestamp_ntz, file_name string, file_format string, header array<string>"
)


def start_upload_stream(
    spark: SparkSession,
    landing: str,
    lines: str,
    shops: DataFrame,
    warehouse: str,
    checkpoint: str,
    files_per_batch: int = 64,
    available_now: bool = True,
    then: Callable[[DataFrame, int], None] | None = None,
):
    """Start the stream; returns the StreamingQuery.

    ``then`` is called with the arrived manifests and the micro-batch's number once these are stored.

    ``lines`` is a Parquet folder of export lines (upload_id, row_no, cells).
    Each micro-batch lists it anew, so lines may land while the stream runs, but
    an upload's lines have to be there before its manifest. Only the lines of
    the batch's own uploads are read: a folder partitioned by upload_id is
    pruned to those partitions, and files sorted by it to their row groups.
    """
    manifests = (
        spark.readStream.schema(MANIFEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    )

    def each(batch: DataFrame, epoch_id: int) -> None:
        arrived = batch.dropDuplicates(["upload_id"]).checkpoint()
        ids = [r.upload_id for r in arrived.select("upload_id").collect()]
        if not ids:
            return
        own_lines = read_table(spark, lines, SCHEMAS[ORDER_EXPORT_ROWS]).where(F.col("upload_id").isin(ids))
        process_uploads(spark, arrived, own_lines, shops, warehouse)
        if then:
            then(arrived, epoch_id)

    writer = manifests.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_order_uploads(
    spark: SparkSession,
    landing: str,
    lines: str,
    shops: DataFrame,
    warehouse: str,
    checkpoint: str,
    files_per_batch: int = 64,
) -> DataFrame:
    """Consume every manifest now in the landing folder, then return the stored snapshots."""
    query = start_upload_stream(spark, landing, lines, shops, warehouse, checkpoint, files_per_batch)
    query.awaitTermination()
    return stored_snapshots(spark, warehouse)
