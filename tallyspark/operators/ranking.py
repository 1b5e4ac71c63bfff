"""A distributed global row number.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the sort key, numbered within each range,
and shifted by the row counts of the ranges before it; only one count per
range (a few hundred rows at most) ever meets in a single task. Range bounds
come from a sample and differ from run to run, so the ranges are written once
and both numbers are taken from that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order``, which must be a total order."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = local.groupBy("_range").agg(F.max("_local").alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per range partition: bounded by the partition count, so broadcast.
    numbered = local.join(F.broadcast(offsets), "_range")
    return numbered.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop(
        "_range", "_local", "_offset"
    )


LOW_VALUES = 1 << 16


def exact_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys, median``: the middle whole number of each group, or the mean of the two middle ones.

    Values are first counted by their quotient by 65,536. Only those that share the
    middle's quotient are then counted one by one, so no task gathers a large group:
    it sees at most one row for each quotient, or for each value with that quotient.
    """
    high = F.floor(F.col(value) / LOW_VALUES).alias("_high")
    whole = Window.partitionBy(*keys)
    coarse = df.groupBy(*keys, high).agg(F.count(F.lit(1)).alias("_n"))
    coarse = coarse.withColumn("_upto", F.sum("_n").over(whole.orderBy("_high"))).withColumn("_all", F.sum("_n").over(whole))
    middles = F.array(F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1)
    places = coarse.select(*keys, "_high", (F.col("_upto") - F.col("_n")).alias("_below"), "_upto", F.explode(middles).alias("_place"))
    places = places.where((F.col("_place") > F.col("_below")) & (F.col("_place") <= F.col("_upto")))
    wanted = places.groupBy(*keys, "_high", "_below").agg(F.collect_list("_place").alias("_places"))
    named = df.withColumn("_high", F.floor(F.col(value) / LOW_VALUES)).join(wanted, [*keys, "_high"])
    fine = named.groupBy(*keys, "_high", "_below", "_places", F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    upto = F.col("_below") + F.sum("_n").over(Window.partitionBy(*keys, "_high").orderBy("_value"))
    found = fine.withColumn("_upto", upto).withColumn("_hits", F.filter("_places", lambda p: (p > F.col("_upto") - F.col("_n")) & (p <= F.col("_upto"))))
    return found.groupBy(*keys).agg((F.sum(F.col("_value") * F.size("_hits")) / 2).alias("median"))
