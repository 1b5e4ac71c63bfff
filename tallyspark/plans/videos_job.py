"""The video intake job: store each new video once, with the tags of its first arrival.

The library is append-only: each load (the whole batch run, or one stream
micro-batch) writes its new keys into its own ``load_id`` partition, and a
key already stored under another load is skipped by an anti-join on the key.
A replayed load overwrites its own partition, so it never sees itself as
"already stored" and a rerun adds nothing. If a record with an earlier
arrival than the stored one shows up late, the load that holds the later
record is rewritten without that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import videos as V
from ..session import shared_dir
from . import schemas
from .store import content_name, drop_partitions, read_table, replace_table, table_path, write_partitions

LIBRARY = "video_library"
TAGS = "video_tags"
REJECTS = "video_rejects"
VERDICTS = "video_verdicts"

LIBRARY_DDL = (
    "ukey string, first_arrival_seq bigint, video_source string, title string, play_count bigint, "
    "digg_count bigint, comment_count bigint, share_count bigint, collect_count bigint, share_url string, "
    "publish_time string, load_id string"
)
TAGS_DDL = "ukey string, arrival_seq bigint, attr_type string, pos int, attr_value string, load_id string"


def stored_library(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, table_path(warehouse, LIBRARY), schemas.struct(spark, LIBRARY_DDL))


def stored_tags(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, table_path(warehouse, TAGS), schemas.struct(spark, TAGS_DDL))


def stored_rejects(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, table_path(warehouse, REJECTS), schemas.struct(spark, schemas.VIDEO_REJECTS))


def store_verdicts(spark: SparkSession, payloads: DataFrame, warehouse: str) -> DataFrame:
    """Store the verdict on every pushed record, and the rejected bodies apart with their reason; return the verdicts."""
    kept_body = F.when(~F.col("accepted"), F.col("body"))
    judged = V.read_video_payloads(payloads, keep_body=True).withColumn("body", kept_body)
    stored = replace_table(judged, table_path(warehouse, VERDICTS))
    replace_table(stored.where("not accepted").select("arrival_seq", "received_at", "body", "reason"), table_path(warehouse, REJECTS))
    return stored.drop("body")


def process_payloads(spark: SparkSession, payloads: DataFrame, warehouse: str, load_id: str) -> None:
    """Parse, key and store one load of pushed records."""
    shared_dir(spark)
    parsed = V.read_video_payloads(payloads, keep_body=True)
    rejects = parsed.where(~F.col("accepted"))
    write_partitions(
        rejects.select("arrival_seq", "received_at", "body", "reason", F.lit(load_id).alias("load_id")),
        table_path(warehouse, REJECTS),
        key="load_id",
    )
    keyed = V.key_videos(parsed.where("accepted"))
    incoming = V.dedupe_videos(V.conform_videos(keyed))

    library = stored_library(spark, warehouse).where(F.col("load_id") != load_id)
    known = library.select("ukey", F.col("first_arrival_seq").alias("_stored_seq"), F.col("load_id").alias("_stored_load"))
    compared = incoming.join(known, "ukey", "left")
    # New keys, and keys whose stored record arrived later than this one.
    fresh = compared.where(F.col("_stored_seq").isNull() | (F.col("first_arrival_seq") < F.col("_stored_seq")))
    fresh = fresh.checkpoint()
    superseded = fresh.where(F.col("_stored_seq").isNotNull()).select("ukey", "_stored_load")

    winners = fresh.select(*V.LIBRARY_COLUMNS, F.lit(load_id).alias("load_id"))
    tags = V.video_tags(keyed).join(
        winners.select("ukey", F.col("first_arrival_seq").alias("arrival_seq")), ["ukey", "arrival_seq"], "left_semi"
    )
    write_partitions(winners, table_path(warehouse, LIBRARY), key="load_id")
    write_partitions(
        tags.select("ukey", "arrival_seq", "attr_type", "pos", "attr_value", F.lit(load_id).alias("load_id")),
        table_path(warehouse, TAGS),
        key="load_id",
    )
    if superseded.limit(1).count():
        _drop_superseded(spark, warehouse, superseded)


def _drop_superseded(spark: SparkSession, warehouse: str, superseded: DataFrame) -> None:
    """Rewrite the loads that hold keys now owned by an earlier arrival, without those keys."""
    loads = superseded.select(F.col("_stored_load").alias("load_id")).distinct()
    for name, reader in ((LIBRARY, stored_library), (TAGS, stored_tags)):
        kept = (
            reader(spark, warehouse)
            .join(loads, "load_id", "left_semi")
            .join(superseded.select("ukey", F.col("_stored_load").alias("load_id")), ["ukey", "load_id"], "left_anti")
            .checkpoint()
        )
        write_partitions(kept, table_path(warehouse, name), key="load_id")
        # A load that lost all its keys has no rows to write, so its old rows are removed.
        emptied = [r.load_id for r in loads.join(kept, "load_id", "left_anti").collect()]
        if emptied:
            drop_partitions(spark, table_path(warehouse, name), reader(spark, warehouse).schema, "load_id", emptied)


def library_view(spark: SparkSession, warehouse: str, receipts: DataFrame | None = None) -> DataFrame:
    """The stored library with its delivery state (false before any delivery)."""
    lib = stored_library(spark, warehouse).select(*V.LIBRARY_COLUMNS)
    if receipts is None:
        return lib.withColumn("synced", F.lit(False))
    synced = V.apply_receipts(lib, receipts).select("ukey", "synced")
    return lib.join(synced, "ukey", "left").withColumn("synced", F.coalesce("synced", F.lit(False)))


def ingest_video_payloads(spark: SparkSession, payloads: DataFrame, warehouse: str, load_id: str | None = None) -> DataFrame:
    """Store every new video of ``payloads`` once; return the library (synced false before delivery).

    A load without a name is named after its content, so a replay replaces
    only itself and other loads stay as they are.
    """
    process_payloads(spark, payloads, warehouse, load_id or content_name(payloads, "arrival_seq", "body"))
    return library_view(spark, warehouse)
