"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tables import cut


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    Each step links all larger neighbours of a node to its smallest one, then
    all smaller ones too, so chains shrink to stars in a logarithmic number of
    steps. A node's minimum is a partial aggregate and its neighbours come by a
    join, so a node with a third of all edges is never gathered in one task.
    Edges with a null end and self-loops say nothing and are left out. Returns
    ``node, component``; nodes without edges do not appear.
    """
    edges = edges.select(
        F.greatest(left, right).alias("u"), F.least(left, right).alias("v")
    ).filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
    edges = cut(edges.distinct())
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outer = both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = outer.groupBy("u").agg(F.min("v").alias("m"))
        inner = outer.join(lowest, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut(inner.unionByName(lowest.withColumnRenamed("m", "v")).distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
