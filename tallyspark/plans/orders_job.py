"""The order upload job: audit uploads, store detail lines, store one snapshot per batch.

``process_uploads`` handles any set of arriving uploads against the stored
tables, so the batch job (all uploads at once) and the stream (one
micro-batch of manifests at a time) share one code path and one result:

1. audit the arriving uploads and merge the verdicts with the stored audit of
   the same batches, so a batch's accepted upload is always its smallest
   usable one, whatever order the uploads arrive in;
2. (re)write the detail of every batch whose accepted upload arrived now;
3. write the snapshots of that detail.

Detail is written before snapshots, and every write replaces whole batch
partitions, so a crash is repaired by running again and a replay changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import DEFAULT_ALIAS_SHOP
from ..operators import orders as O
from ..operators import uploads as U
from . import schemas
from ..session import shared_dir
from .store import drop_partitions, exists, read_table, replace_table, table_path, write_partitions

AUDIT = "upload_audit"
QUARANTINE = "upload_quarantine"
DETAIL = "raw_orders"
SNAPSHOTS = "daily_snapshots"
PLAN = "batch_plan"
COMPLETE = "complete"
EXPORT_AUDIT = "export_audit"
EXPORT_QUARANTINE = "export_quarantine"


# The audit and quarantine tables are manifest-sized; they are stored in a
# fixed number of hash buckets of batch_id rather than one folder per batch.
AUDIT_BUCKETS = 16
# A larger batch's detail is written by several tasks.
LINES_PER_FILE = 1_000_000


def _bucket(col: str = "batch_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(AUDIT_BUCKETS)).cast("int")


def _audit_table(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, table_path(warehouse, AUDIT), schemas.struct(spark, schemas.UPLOAD_AUDIT))


def _merged_audit(spark: SparkSession, gated: DataFrame, uploads: DataFrame, warehouse: str) -> DataFrame:
    """The full contents of every audit bucket the arriving uploads touch.

    Verdicts of the touched batches are recomputed from the stored verdicts
    plus the arriving ones, so a batch's accepted upload is always its
    smallest usable upload; other batches of those buckets are carried over.
    """
    form = uploads.select(
        "upload_id",
        "file_name",
        F.col("platform").alias("form_platform"),
        F.col("shop_name").alias("form_shop_name"),
        "received_at",
    )
    arriving = gated.join(form, "upload_id").select(
        "upload_id",
        "batch_id",
        F.when(~F.col("accepted"), F.col("reason"))
        .when(~F.col("time_ok"), F.lit("empty_time_column"))
        .otherwise(F.lit(None).cast("string"))
        .alias("failure"),
        "missing",
        "rows",
        "non_blank",
        "file_name",
        "form_platform",
        "form_shop_name",
        "received_at",
    )
    stored = _audit_table(spark, warehouse)
    touched = arriving.select("batch_id").distinct()
    same_batches = (
        stored.join(touched, "batch_id", "left_semi")
        .join(arriving.select("upload_id"), "upload_id", "left_anti")
        .select(
            "upload_id",
            "batch_id",
            F.when(F.col("status").isin("accepted", "replay"), F.lit(None).cast("string"))
            .otherwise(F.col("status"))
            .alias("failure"),
            "missing",
            "rows",
            "non_blank",
            "file_name",
            "form_platform",
            "form_shop_name",
            "received_at",
        )
    )
    both = arriving.unionByName(same_batches)
    usable = F.col("failure").isNull()
    # A batch has a handful of uploads (a file and its replays): a small window.
    first = F.min(F.when(usable, F.col("upload_id"))).over(Window.partitionBy("batch_id"))
    status = (
        F.when(~usable, F.col("failure"))
        .when(F.col("upload_id") == first, F.lit("accepted"))
        .otherwise(F.lit("replay"))
    )
    columns = ["upload_id", "batch_id", "status", "missing", "rows", "non_blank", "file_name", "form_platform",
               "form_shop_name", "received_at", "batch_bucket"]
    recomputed = both.select(*columns[:2], status.alias("status"), *columns[3:-1], _bucket().alias("batch_bucket"))
    buckets = recomputed.select("batch_bucket").distinct()
    carried = stored.join(buckets, "batch_bucket", "left_semi").join(touched, "batch_id", "left_anti")
    return recomputed.unionByName(carried.select(*columns))


def process_uploads(
    spark: SparkSession,
    uploads: DataFrame,
    rows: DataFrame,
    shops: DataFrame,
    warehouse: str,
    alias_shop: str = DEFAULT_ALIAS_SHOP,
    by_batch: bool = True,
) -> int:
    """Audit, conform and store the given uploads; returns how many batches were (re)written.

    Without ``by_batch`` detail and snapshots are replaced whole, in a few large files
    instead of a folder per batch. That suits stores that are filled once and then read in full.
    """
    shared_dir(spark)
    # Per-upload verdicts are manifest-sized; materializing them once keeps the
    # line scan behind the time gate from running again for every use.
    # A manifest is one small file, which one task would read, and binding its headers takes
    # long. Without the checkpoint Spark would judge the headers before it spreads the rows.
    spread = uploads.repartition(spark.sparkContext.defaultParallelism, "upload_id").checkpoint()
    gated = U.gated_uploads(spread, rows).checkpoint()
    # Cutting the audit's lineage keeps the bucket rewrite from reading the
    # files it replaces.
    audit = _merged_audit(spark, gated, uploads, warehouse).checkpoint()
    write_partitions(audit, table_path(warehouse, AUDIT), key="batch_bucket")
    write_partitions(
        audit.where(~F.col("status").isin("accepted", "replay")), table_path(warehouse, QUARANTINE), key="batch_bucket"
    )

    chosen_now = audit.where(F.col("status") == "accepted").select("upload_id").join(
        gated.select("upload_id"), "upload_id", "left_semi"
    )
    plan = U.plan_batches(gated.join(chosen_now, "upload_id", "left_semi"), shops, alias_shop)
    # Stored as a table, for Spark knows the size of files: a plan that is small then goes to
    # the lines. The size of a checkpoint is a guess, so all lines were shuffled to meet it.
    plan = replace_table(plan, table_path(warehouse, PLAN))
    written = plan.count()
    if written == 0:
        return 0
    detail = O.conform_lines(rows, plan).select(
        *[c for c in O.DETAIL_COLUMNS if c != "batch_id"], "batch_id"
    )
    columns = [c for c in O.SNAPSHOT_COLUMNS if c != "batch_id"] + ["batch_id"]
    if not by_batch:
        stored = replace_table(detail, table_path(warehouse, DETAIL))
        replace_table(O.daily_metrics(O.reportable_orders(stored)).select(*columns), table_path(warehouse, SNAPSHOTS))
        return written
    # Kept while both tables are written: the stored detail is a folder per batch, and
    # finding the arrived batches among all earlier ones would cost more with every upload.
    detail = detail.persist()
    write_partitions(detail, table_path(warehouse, DETAIL), part=F.floor(F.col("row_no") / LINES_PER_FILE))
    write_partitions(
        O.daily_metrics(O.reportable_orders(detail)).select(*columns), table_path(warehouse, SNAPSHOTS), part=F.lit(0)
    )
    detail.unpersist()
    return written


def stored_snapshots(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, table_path(warehouse, SNAPSHOTS), schemas.struct(spark, schemas.DAILY_SNAPSHOTS)).select(
        *O.SNAPSHOT_COLUMNS
    )


def stored_detail(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, table_path(warehouse, DETAIL), schemas.struct(spark, schemas.RAW_ORDERS)).select(
        *O.DETAIL_COLUMNS
    )


def stored_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    return _audit_table(spark, warehouse).select("upload_id", "batch_id", "status", "missing", "rows", "non_blank")


def stored_arrivals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per stored batch, the first of its usable uploads to arrive: ``batch_id, upload_id, alerted_at``."""
    usable = _audit_table(spark, warehouse).where(F.col("status").isin("accepted", "replay"))
    first = usable.groupBy("batch_id").agg(F.min(F.struct("received_at", "upload_id")).alias("_a"))
    return first.select("batch_id", "_a.upload_id", F.col("_a.received_at").alias("alerted_at"))


def stored_quarantine(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rejected uploads with their reason and the form values they came with."""
    table = read_table(spark, table_path(warehouse, QUARANTINE), schemas.struct(spark, schemas.UPLOAD_AUDIT))
    return table.select("upload_id", "batch_id", F.col("status").alias("reason"), "missing", "file_name",
                        "form_platform", "form_shop_name")


def ingest_order_uploads(
    spark: SparkSession,
    uploads: DataFrame,
    rows: DataFrame,
    shops: DataFrame,
    warehouse: str,
    alias_shop: str = DEFAULT_ALIAS_SHOP,
) -> DataFrame:
    """Run the upload job over every upload and return the stored snapshots."""
    process_uploads(spark, uploads, rows, shops, warehouse, alias_shop)
    return stored_snapshots(spark, warehouse)


def order_store(
    spark: SparkSession,
    uploads: DataFrame,
    rows: DataFrame,
    shops: DataFrame,
    warehouse: str,
    alias_shop: str = DEFAULT_ALIAS_SHOP,
) -> str:
    """The warehouse, with every given upload stored; one that was filled before is left as it is.

    The last step writes a mark, so a run that broke off is done again from the start.
    """
    mark = table_path(warehouse, COMPLETE)
    if not exists(spark, mark):
        process_uploads(spark, uploads, rows, shops, warehouse, alias_shop, by_batch=False)
        spark.range(1).write.mode("overwrite").parquet(mark)
    return warehouse


def store_export_audit(spark: SparkSession, uploads: DataFrame, warehouse: str) -> DataFrame:
    """Store the header audit of every upload, and the rejected ones with their reason; return the audit as stored."""
    audit = replace_table(U.validate_exports(uploads), table_path(warehouse, EXPORT_AUDIT))
    replace_table(audit.where(~F.col("accepted")), table_path(warehouse, EXPORT_QUARANTINE))
    return audit


def rollback_order_batches(spark: SparkSession, warehouse: str, batch_ids) -> DataFrame:
    """Delete batches from the stored snapshots, then from the detail; report rows removed.

    Snapshots go first, so an interrupted rollback never leaves snapshots
    without their detail; running it again finishes the job and removes 0.
    """
    ids = list(batch_ids or [])
    if not ids:
        raise ValueError("batch_ids must name at least one batch")
    snap = drop_partitions(
        spark, table_path(warehouse, SNAPSHOTS), schemas.struct(spark, schemas.DAILY_SNAPSHOTS), "batch_id", ids
    )
    detail = drop_partitions(
        spark, table_path(warehouse, DETAIL), schemas.struct(spark, schemas.RAW_ORDERS), "batch_id", ids
    )
    return spark.createDataFrame(
        [("raw_orders", detail), ("daily_snapshots", snap)], "table string, rows_removed bigint"
    )
