"""Whole jobs from raw export files to a report: read, check, store, compare.

A manifest names each file and says what it is; all data comes from the files.
Files are parsed once. What is rejected is stored with its reason, and the report
is built from everything stored so far, earlier runs included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_ALIAS_SHOP, MATERIAL_HEADERS, MATERIAL_REQUIRED
from ..operators import materials as M
from ..operators import reports as R
from ..session import shared_dir
from ..sources.exports import read_exports
from .materials_job import ingest_material_reports
from .orders_job import process_uploads, stored_snapshots
from .store import table_path, write_partitions

REJECTED_MATERIALS = "material_rejects"


def _parsed(spark: SparkSession, folder: str, headers: bool | str = True) -> DataFrame:
    shared_dir(spark)
    return read_exports(spark, folder, headers).drop("source_file").checkpoint()


def refund_report_from_files(
    spark: SparkSession, manifest: DataFrame, folder: str, shops: DataFrame, warehouse: str, alias_shop: str = DEFAULT_ALIAS_SHOP
) -> DataFrame:
    """Take in order export files and return the global refund report.

    ``manifest`` has ``file_name, upload_id, batch_id, platform, shop_name,
    measured_at``. Every file gets a stored verdict; a file that the manifest
    names but the folder lacks has no columns and is rejected.
    """
    found = _parsed(spark, folder, headers="only")
    headers = found.where("row_no = 0").select("file_name", "header")
    uploads = manifest.join(headers, "file_name", "left").withColumn("header", F.coalesce("header", F.array().cast("array<string>")))
    if "received_at" not in uploads.columns:
        uploads = uploads.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    lines = found.where("row_no > 0").join(manifest.select("file_name", "upload_id"), "file_name").select("upload_id", "row_no", "cells")
    process_uploads(spark, uploads, lines, shops, warehouse, alias_shop)
    return R.global_refund_report(R.latest_report_rows(R.snapshot_report(stored_snapshots(spark, warehouse))))


def material_report_from_files(spark: SparkSession, manifest: DataFrame, folder: str, warehouse: str) -> DataFrame:
    """Take in ad-material report files and compare the newest stored batch with earlier ones.

    ``manifest`` has ``file_name, batch_id, upload_time, original_filename``. A
    file without the creative's id, its name or any of the measures is rejected
    whole, and stored with the headers it lacks.
    """
    names = F.array(*[F.lit(MATERIAL_HEADERS[c]) for c in MATERIAL_REQUIRED])
    files = _parsed(spark, folder).join(manifest, "file_name").withColumn("missing", F.array_except(names, "header"))
    rejects = files.where("row_no = 0 and size(missing) > 0").select("upload_time", "original_filename", "missing", "batch_id")
    write_partitions(rejects, table_path(warehouse, REJECTED_MATERIALS))
    cell = {c: F.get("cells", F.array_position("header", F.lit(h)).cast("int") - 1) for c, h in MATERIAL_HEADERS.items()}
    rows = files.where("row_no > 0 and size(missing) = 0").select("batch_id", "row_no", "upload_time", "original_filename", *[v.alias(c) for c, v in cell.items()])
    return M.material_diff_report(ingest_material_reports(spark, rows, warehouse))
