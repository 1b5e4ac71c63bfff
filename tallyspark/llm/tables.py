"""Reading the corpus tables, and the row conventions the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import remove_folder, shared_dir
from tallyspark.sources.tables import table_path


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ``pages``, ...) of the folder."""
    return spark.read.parquet(table_path(folder, name))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fold that no classifier learns from: crc32 of the id's text, modulo ``folds``, is 0."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def cut(df: DataFrame) -> DataFrame:
    """The same rows with their lineage cut by a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def release(*frames: DataFrame) -> None:
    """Delete the checkpoint files of frames that ``cut`` returned and nothing reads any more."""
    for df in frames:
        remove_folder(df.sparkSession, df._jdf.queryExecution().logical().rdd().getCheckpointFile().get())
