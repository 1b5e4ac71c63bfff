"""The material upload job: type each report's lines and store them by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import MATERIAL_REQUIRED
from ..operators import materials as M
from . import schemas
from .store import drop_partitions, read_table, table_path, write_partitions

MATERIALS = "material_reports"


class MissingColumns(ValueError):
    """A report lacks required columns and is rejected whole."""


def check_material_columns(rows: DataFrame) -> None:
    missing = [c for c in MATERIAL_REQUIRED if c not in rows.columns]
    if missing:
        raise MissingColumns(f"report rejected, missing columns: {', '.join(missing)}")


def stored_materials(spark: SparkSession, warehouse: str) -> DataFrame:
    table = read_table(spark, table_path(warehouse, MATERIALS), schemas.struct(spark, schemas.MATERIAL_REPORTS))
    return table.select(*M.MATERIAL_COLUMNS)


def ingest_material_reports(spark: SparkSession, rows: DataFrame, warehouse: str) -> DataFrame:
    """Conform every report line and store it partitioned by batch; a replay replaces its batch."""
    check_material_columns(rows)
    conformed = M.conform_materials(rows)
    write_partitions(
        conformed.select(*[c for c in M.MATERIAL_COLUMNS if c != "batch_id"], "batch_id"),
        table_path(warehouse, MATERIALS),
    )
    return stored_materials(spark, warehouse)


def rollback_material_batch(spark: SparkSession, warehouse: str, batch_id: str) -> DataFrame:
    """Delete one stored report batch; report the rows removed (0 when already gone)."""
    if not batch_id:
        raise ValueError("batch_id is required")
    removed = drop_partitions(
        spark,
        table_path(warehouse, MATERIALS),
        schemas.struct(spark, schemas.MATERIAL_REPORTS),
        "batch_id",
        [batch_id],
    )
    return spark.createDataFrame([("material_reports", removed)], "table string, rows_removed bigint")
