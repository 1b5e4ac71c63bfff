"""Batch-partitioned Parquet tables: idempotent writes, reads by schema, and rollback.

Every stored table is a folder of Parquet files partitioned by a key column
(``batch_id`` for uploads). Writing replaces exactly the partitions present in
the data (dynamic partition overwrite), so replaying a batch equals writing it
once. Reads always name the schema, so files written by an older version show
NULL in columns added later, and partition values are never re-typed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def write_partitions(df: DataFrame, path: str, key: str = "batch_id", part: Column | None = None) -> None:
    """Replace the partitions of ``key`` present in ``df``; leave the others.

    A rebalance by the key precedes the write, so each partition folder gets
    a few well-sized files instead of one per task; adaptive execution splits
    a huge batch over several tasks and merges small ones.

    With thousands of small partitions, opening their files takes longer than
    writing the rows. ``part`` suits those: partitions are dealt out evenly by number,
    not by size, and rows of one partition share a file where ``part`` is equal.
    """
    if part is None:
        dealt = df.hint("rebalance", key)
    else:
        spark = df.sparkSession
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
        dealt = df.repartition(tasks, F.col(key), part)
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(path).limit(0)
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a stored table with the given schema; an absent table reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def partition_folder(path: str, key: str, value: str) -> str:
    """The folder of one partition, with the characters escaped that Spark escapes in folder names."""
    return f"{path}/{key}=" + re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value)


def drop_partitions(spark: SparkSession, path: str, schema: StructType, key: str, values) -> int:
    """Remove the partitions ``key = value`` of a stored table; return the rows removed.

    Rows are counted first. Each partition is then overwritten with no rows;
    running it again removes 0. Only the folders of these partitions are read, for
    listing a table of many thousand partitions takes longer than the removal.
    """
    values = list(dict.fromkeys(map(str, values)))
    if not values:
        raise ValueError("name at least one partition to remove")
    folders = [f for f in (partition_folder(path, key, v) for v in values) if exists(spark, f)]
    if not folders:
        return 0
    stored = spark.read.schema(schema).option("basePath", path).parquet(*folders)
    removed = stored.where(F.col(key).isin(values)).groupBy(key).count().collect()
    nothing = spark.createDataFrame([], StructType([f for f in schema.fields if f.name != key]))
    for value, _ in removed:
        nothing.write.mode("overwrite").parquet(partition_folder(path, key, value))
    return sum(n for _, n in removed)


def content_name(rows: DataFrame, *columns: str) -> str:
    """A load's name from its content: equal rows in any order give the same name, repeats included."""
    total = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    found = rows.agg(F.count("*").alias("n"), total.alias("h")).first()
    return f"load-{found.n}-{int(found.h or 0) & (2**64 - 1):016x}"


def files_name(spark: SparkSession, paths: list[str]) -> str:
    """A name for the present state of input files, from their paths, sizes and times of change; contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return content_name(files.select("path", "length", "modificationTime"), "path", "length", "modificationTime")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write a small table whole in place of an earlier one; return the rows as stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
