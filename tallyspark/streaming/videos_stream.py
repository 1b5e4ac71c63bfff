"""Streaming video intake: store each pushed record unless its key was ever seen.

Pushed records land as Parquet files. Each micro-batch is one load of the
append-only library (``load_id`` = the micro-batch id), so a replayed
micro-batch overwrites exactly what it wrote before. The set of seen keys is
the stored library itself and never expires, hence no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.videos_job import library_view, process_payloads

PAYLOAD_SCHEMA = "arrival_seq bigint, received_at timestamp_ntz, body string"


def start_video_stream(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    checkpoint: str,
    files_per_batch: int = 64,
    available_now: bool = True,
):
    payloads = (
        spark.readStream.schema(PAYLOAD_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    )

    def each(batch: DataFrame, epoch_id: int) -> None:
        process_payloads(spark, batch, warehouse, load_id=f"epoch-{epoch_id:08d}")

    writer = payloads.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_video_payloads(
    spark: SparkSession, landing: str, warehouse: str, checkpoint: str, files_per_batch: int = 64
) -> DataFrame:
    """Consume every payload file now in the landing folder; return the library."""
    start_video_stream(spark, landing, warehouse, checkpoint, files_per_batch).awaitTermination()
    return library_view(spark, warehouse)
