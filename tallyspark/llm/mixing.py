"""Mix the sources of a corpus to target weights, repeating small ones and thinning large ones.

The mix is dealt out in blocks of equally many words by highest quotients
(Sainte-Laguë): first to sources by their targets, then within a source to
shards by their size. Each shard puts its documents in a seeded order, as one
stream of blocks, and takes its quota from a seeded block on, round and round.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import corpus_table, cut
from tallyspark.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"
SALTS = 64


def apportion(votes: np.ndarray, seats: int) -> np.ndarray:
    """Seats by the highest quotients of the votes and 1, 3, 5, ...; ties go to the party named first."""
    votes = np.asarray(votes, float)
    won = np.zeros(len(votes), np.int64)
    if votes.sum() <= 0:
        return won
    # Rounding gives at most half a seat more than a party's share, so this many seats are won by the highest quotients.
    sure = seats - len(votes) / 2
    if sure > 0:
        won = np.floor(votes / votes.sum() * sure + 0.5).astype(np.int64)
    best = [(-v / (2 * w + 1), n) for n, (v, w) in enumerate(zip(votes.tolist(), won.tolist(), strict=True)) if v > 0]
    heapq.heapify(best)
    for _ in range(seats - int(won.sum())):
        n = best[0][1]
        won[n] += 1
        heapq.heapreplace(best, (-votes[n] / (2 * won[n] + 1), n))
    return won


def targets(sizes: np.ndarray, weights: np.ndarray, most: float) -> np.ndarray:
    """Share all sizes by weight; a target stops at ``most`` times its size, and the others share what is over."""
    target, free = np.zeros(len(sizes)), weights > 0
    while free.any():
        rest = sizes.sum() - target[~free].sum()
        target[free] = rest * weights[free] / weights[free].sum()
        full = free & (target > most * sizes)
        if not full.any():
            break
        target[full] = most * sizes[full]
        free &= ~full
    return target


def source_key(source: Column) -> Column:
    """A text for each source, in order of code points, with null last."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("~"))


def mix_sources(sized: DataFrame, weights: DataFrame, most: int = 3, block: int = 32, shard: int = 1 << 20, seed: int = 17) -> DataFrame:
    """How many words the mix takes of every document: ``doc_id, size, source_size, target, taken``.

    ``sized`` has ``doc_id, source, size`` (words) and ``weights`` has ``source,
    weight``; null is a source, and one without a weight is left out of the mix.
    The mix is as large as all sources together. ``taken`` counts repeats and never
    exceeds ``most`` times the size; at a block's edge a document may be taken in
    part. A source comes within about a ``block`` of its target, but for full shards. The same rows
    and seed give the same mix. A shard holds about ``shard`` words, so a source of
    any size spreads over many tasks; sources are a table of one row each.
    """
    ship_package(sized.sparkSession)
    sized = sized.select("doc_id", source_key(F.col("source")).alias("source"), F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = totals.join(weights.select(source_key(F.col("source")).alias("source"), "weight"), "source", "left")

    def deal_to_sources(sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("source")
        sizes = sources["source_size"].to_numpy(float)
        target = targets(sizes, sources["weight"].fillna(0).to_numpy(float), most)
        return sources[["source", "source_size"]].assign(target=target, quota=apportion(target, round(target.sum() / block)), shards=np.ceil(sizes / shard).astype(int).clip(min=1))

    plan = cut(weighed.groupBy().applyInPandas(deal_to_sources, "source string, source_size long, target double, quota long, shards long"))
    order = F.xxhash64(F.lit(seed), "doc_id")
    # A source may have most of all rows: its rows meet copies of its plan in many tasks.
    copies = plan.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = sized.withColumn("salt", F.pmod(order, F.lit(SALTS)).cast("int"))
    dealt = salted.join(copies, ["source", "salt"]).drop("salt").withColumn("order", order).withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), "shards"))

    def deal_to_shards(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        return shards[["source", "shard", "length"]].assign(quota=apportion(shards["length"].to_numpy(), int(shards["quota"].iloc[0])))

    lengths = dealt.groupBy("source", "shard", "quota").agg(F.sum("size").alias("length"))
    quotas = lengths.groupBy("source").applyInPandas(deal_to_shards, "source string, shard long, length long, quota long")
    words = F.least(F.col("quota") * block, F.col("length") * most)
    first = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.greatest(F.ceil(F.col("length") / block), F.lit(1))) * block
    streams = quotas.filter("length > 0").select("source", "shard", "length", F.floor(words / F.col("length")).alias("rounds"), F.least(first, "length").alias("begin"), (words % F.col("length")).alias("more"))
    so_far = Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.drop("quota").join(streams, ["source", "shard"], "left").withColumn("end", F.sum("size").over(so_far))

    def overlap(begin: Column) -> Column:
        """Words of the document within ``more`` words from ``begin`` on."""
        return F.greatest(F.least("end", begin + F.col("more")) - F.greatest(F.col("end") - F.col("size"), begin), F.lit(0))

    taken = F.col("rounds") * F.col("size") + overlap(F.col("begin")) + overlap(F.col("begin") - F.col("length"))
    return placed.select("doc_id", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """The sources in order of code points, null last, with the weights in turn."""
    # One row for each source, so numbering them in one task is no burden.
    turn = F.row_number().over(Window.orderBy(source_key(F.col("source")))) - 1
    return sources.select("source").distinct().withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents, with sources weighing 5, 2 and 1 in turn."""
    words = F.regexp_count("text", F.lit(WORD))
    sized = cut(corpus_table(spark, folder, "documents").select("doc_id", "source", F.coalesce(words, F.lit(0)).alias("size")))
    return mix_sources(sized, cycled_weights(sized, (5, 2, 1)))
