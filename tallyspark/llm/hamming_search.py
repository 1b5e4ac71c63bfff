"""Find the nearest vectors by cosine, through binary codes and several hash indexes.

A learned rotation turns each vector into 64 bits; near vectors differ in few
of them. The code is cut into bytes, each with an index of its own: two codes
within a radius r agree up to r // 8 bits in at least one byte, so probing those
finds every code within the radius. The vectors found are ranked exactly.
"""

from __future__ import annotations

from functools import partial
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import corpus_table, cut
from tallyspark.session import ship_package

BITS, BYTES = 64, 8
# Rows the rotation and the radius are fitted on, and rows and queries that meet in one task.
FIT_ROWS, BLOCK_ROWS, BLOCK_QUERIES = 4096, 8192, 4096
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_rotation(sample: np.ndarray, steps: int = 30) -> np.ndarray:
    """A projection to 64 signs that lose little: principal axes, then turned until they sit close to the signs (ITQ).

    Vectors with fewer than 64 dimensions get several such turns side by side.
    """
    rng, x = np.random.default_rng(7), unit(sample)
    axes = np.linalg.svd(x, full_matrices=False)[2][: min(BITS, x.shape[1])].T
    if axes.shape[1] < min(BITS, x.shape[1]):
        axes = np.eye(x.shape[1])[:, :BITS]
    parts = []
    while sum(p.shape[1] for p in parts) < BITS:
        turn = np.linalg.qr(rng.standard_normal((axes.shape[1],) * 2))[0]
        for _ in range(steps):
            u, _, v = np.linalg.svd(np.sign(x @ axes @ turn).T @ (x @ axes))
            turn = (u @ v).T
        parts.append(axes @ turn)
    return np.hstack(parts)[:, :BITS]


def codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ rotation > 0, axis=1)


def fit_radius(sample: np.ndarray, rotation: np.ndarray, k: int, recall: float) -> int:
    """The radius that holds the given share of true neighbours among the sample.

    Neighbours in the whole table are nearer than those in a sample of it, so its recall is no lower.
    """
    if len(sample) < 2:
        return BITS
    x, c = unit(sample), codes(sample, rotation)
    asked = np.arange(min(512, len(x)))
    cosine = x[asked] @ x.T
    cosine[asked, asked] = -2
    near = np.argsort(-cosine, axis=1)[:, : min(k, len(x) - 1)]
    return int(np.quantile(_ONES[c[near] ^ c[asked][:, None]].sum(axis=2), recall, method="higher"))


def _search(rows: pd.DataFrame, queries: pd.DataFrame, rotation: np.ndarray, radius: int, k: int) -> pd.DataFrame:
    """The k nearest rows of this block for each query of this block."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(rows) and len(queries):
        ids, x = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        q_ids, q = queries["vec_id"].to_numpy(), np.stack(queries["embedding"].to_numpy()).astype(np.float64)
        size, c, asked = np.sqrt((x * x).sum(axis=1)), codes(x, rotation), codes(q, rotation)
        index = []
        for b in range(BYTES):
            order = np.argsort(c[:, b], kind="stable")
            index.append(np.split(order, np.searchsorted(c[order, b], np.arange(1, 256))))
        flips = [np.flatnonzero(_ONES <= t) for t in range(BYTES + 1)]
        for i in range(len(q)):
            wanted, reach = min(k, len(ids) - int((ids == q_ids[i]).any())), radius
            while True:
                seen = np.zeros(len(ids), bool)
                for b in range(BYTES):
                    seen[np.concatenate([index[b][v] for v in flips[min(BYTES, reach // BYTES)] ^ asked[i, b]])] = True
                at = np.flatnonzero(seen)
                at = at[(_ONES[c[at] ^ asked[i]].sum(axis=1) <= reach) & (ids[at] != q_ids[i])]
                if len(at) >= wanted or reach >= BITS:
                    break
                reach += BYTES
            # Summed row by row, so equal vectors score exactly alike and ties go by id.
            score = (x[at] * q[i]).sum(axis=1) / (size[at] * np.sqrt((q[i] * q[i]).sum()))
            best = np.lexsort((ids[at], -score))[:k]
            out["query_id"].append(np.full(len(best), q_ids[i]))
            out["vec_id"].append(ids[at][best])
            out["score"].append(score[best])
    return pd.DataFrame({name: np.concatenate(v) if v else np.zeros(0) for name, v in out.items()})


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.98) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the k nearest vectors found, without itself.

    Both tables have ``vec_id`` (whole numbers) and ``embedding``. Vectors that are null, zero, hold a
    null or non-finite component, or are of another length than most take no
    part, and neither do null ids. Equal scores go to the smaller id. Every row is indexed; blocks of
    rows meet blocks of queries, so no task holds more than one of each. Where
    a block has fewer than k rows within the radius, the radius grows there.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def sound(df: DataFrame) -> DataFrame:
        whole = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)) & F.exists("embedding", lambda v: v != 0)
        return df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(F.col("vec_id").isNotNull() & whole)

    rows, asked = sound(vectors), sound(queries)
    lengths = sorted(rows.groupBy(F.size("embedding").alias("size")).count().collect(), key=lambda r: (-r["count"], r["size"]))
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not lengths:
        return empty
    size, total = lengths[0]
    rows, asked = rows.filter(F.size("embedding") == size), asked.filter(F.size("embedding") == size)
    drawn = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < min(1.0, FIT_ROWS / total) * (1 << 20)).select("embedding").limit(2 * FIT_ROWS).toPandas()
    sample = np.stack(drawn["embedding"].to_numpy()) if len(drawn) else np.eye(size)
    rotation = fit_rotation(sample)
    radius = fit_radius(sample, rotation, k, recall)
    parts, asks = ceil(total / BLOCK_ROWS), max(1, ceil(asked.count() / BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<long>")))

    left = dealt(rows, "part", parts, "ask", asks).groupBy("part", "ask")
    right = dealt(asked, "ask", asks, "part", parts).groupBy("part", "ask")
    find = partial(_search, rotation=rotation, radius=radius, k=k)
    found = left.cogroup(right).applyInPandas(lambda a, b: find(a, b), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return cut(found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth vector."""
    vectors = corpus_table(spark, folder, "embeddings")
    return search(vectors, vectors.filter("vec_id % 50 = 0"))
