"""How quality filters interact: what each removes, alone and after the others.

Filters of a corpus are run one after another, so what a filter seems to remove
depends on its place. The audit counts, for every order of the filters and every
step, what the step removes, what others had removed already, and which labelled
documents are lost. Texts are read once; all orders follow from how many
documents fail which set of filters.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import corpus_table
from tallyspark.session import ship_package

# Kinds of bytes: white space, others, A-Z, symbols of markup and code, and bytes that continue a code point.
SPACE, PLAIN, CAPITAL, SYMBOL, REST = range(5)
KIND = np.full(256, PLAIN, np.uint8)
KIND[[0x20, *range(0x09, 0x0E)]] = SPACE
KIND[ord("A") : ord("Z") + 1] = CAPITAL
KIND[list(b"#$%&*|")] = SYMBOL
KIND[0x80:0xC0] = REST

# The transducer is either between words (0) or in one (1). A step is its state times 5 plus the kind of the next
# byte; each step counts towards words begun, capitals, code points and symbols as its row here says.
COUNTS = ["n_words", "capitals", "code_points", "symbols"]
EMITS = np.array([[not state and kind != SPACE, kind == CAPITAL, kind != REST, kind == SYMBOL] for state in range(2) for kind in range(5)], np.int64)
BLOCK = 1 << 16

# Conditions under which a document fails, over the counts of its text and whether the text was there before.
FILTERS = {
    "A": "n_words < 50",
    "B": "100 * distinct_words < 65 * n_words",
    "C": "100 * capitals > 5 * code_points",
    "D": "symbols > 0",
}
REPEATS = "E"


def scan(text: bytes) -> tuple[list[int], int]:
    """The sums of ``COUNTS``, and the number of distinct words, of a UTF-8 text in one pass.

    The words' spans go into a hash table that compares the bytes where hashes
    agree. Blocks keep the working memory small on long texts; the state and an open word carry over.
    """
    steps, words, inside, begin = np.zeros(len(EMITS), np.int64), set(), False, []
    for at in range(0, len(text), BLOCK):
        kinds = KIND[np.frombuffer(text, np.uint8, min(BLOCK, len(text) - at), at)]
        now = kinds != SPACE
        state = np.concatenate([[inside], now[:-1]])
        steps += np.bincount(state * np.uint8(5) + kinds, minlength=len(EMITS))
        edges = begin + (np.flatnonzero(now != state) + at).tolist()
        inside = now[-1]
        begin = [edges.pop()] if inside else []
        words.update(map(text.__getitem__, map(slice, edges[::2], edges[1::2])))
    words.update(text[b:] for b in begin)
    return (steps @ EMITS).tolist(), len(words)


def text_counts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``doc_id, part, digest``, the four counts and ``distinct_words`` of every row's whole text; null text counts as empty."""
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(part).cast("string").alias("part"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, digests = [], []
            for value in batch.column("text"):
                data = value.as_py()
                sums, distinct = scan(data)
                found.append([*sums, distinct])
                digests.append(sha256(data).digest())
            columns = np.array(found, np.int64).reshape(-1, len(COUNTS) + 1).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(digests, pa.binary()), *map(pa.array, columns)], ["doc_id", "part", "digest", *COUNTS, "distinct_words"]
            )

    sizes = ", ".join(f"{c} long" for c in [*COUNTS, "distinct_words"])
    return rows.mapInArrow(count, f"doc_id {dict(rows.dtypes)['doc_id']}, part string, digest binary, {sizes}")


def failure_sets(counts: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS) -> DataFrame:
    """``part, fails, docs, good, toxic``: documents by the set of filters they fail, a bit for each filter.

    The last bit marks texts that a smaller doc_id has anywhere in the table. Equal
    rows are counted together before they meet by text, so a text with most of all
    rows is a few rows by then. The smallest id of a text keeps one row without the mark.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    bits = sum((F.expr(rule).cast("int") * (1 << n) for n, rule in enumerate(filters.values())), F.lit(0))
    judged = counts.select("doc_id", F.coalesce("part", F.lit("")).alias("part"), "digest", bits.alias("fails")).join(marks, "doc_id", "left")
    kinds = ["part", "fails", "good", "toxic"]
    judged = judged.fillna(False, ["good", "toxic"]).groupBy("digest", *kinds).agg(F.count("*").alias("n"), F.min("doc_id").alias("low"))
    row = F.struct("low", *kinds)
    judged = judged.withColumn("kept", (row == F.min(row).over(Window.partitionBy("digest"))).cast("long"))

    def share(docs: Column, fails: Column) -> Column:
        return F.struct(fails.alias("fails"), docs.alias("docs"), (docs * F.col("good").cast("long")).alias("good"), (docs * F.col("toxic").cast("long")).alias("toxic"))

    split = F.array(share(F.col("kept"), F.col("fails")), share(F.col("n") - F.col("kept"), F.col("fails") + (1 << len(filters))))
    return judged.select("part", F.inline(split)).groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])


def audit_orders(sets: DataFrame, names: list[str]) -> DataFrame:
    """One row per part, order of the filters and step: what the step's filter removes, and what it would have.

    ``shapley`` is what the filter removes at its step, summed over all orders:
    of k filters that a document fails, each comes first in one order of k.
    """
    orders = [
        {"filter_order": "".join(names[f] for f in order), "step": n + 1, "own": 1 << own, "before": sum(1 << f for f in order[:n])}
        for order in permutations(range(len(names))) for n, own in enumerate(order)
    ]
    # A part has at most one row for each set of filters.
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("sets"))
    steps = F.from_json(F.lit(json.dumps(orders)), "array<struct<filter_order:string, step:int, own:int, before:int>>")
    at = parts.select("part", "sets", F.inline(steps))
    everywhere = len(orders) // len(names)

    def total(count: str, rule) -> Column:
        return F.aggregate("sets", F.lit(0).cast("long"), lambda sum_, s: sum_ + F.when(rule(s.fails), s[count]).otherwise(0))

    own, before = F.col("own"), F.col("before")
    gone = lambda fails: (fails.bitwiseAND(own) != 0) & (fails.bitwiseAND(before) == 0)
    shares = F.aggregate(
        "sets", F.lit(0).cast("long"), lambda sum_, s: sum_ + F.when(s.fails.bitwiseAND(own) != 0, F.expr(f"{everywhere}L") * s.docs / F.bit_count(s.fails)).otherwise(0).cast("long")
    )
    return at.select(
        "part", "filter_order", "step",
        total("docs", lambda fails: fails.bitwiseAND(own.bitwiseOR(before)) == 0).alias("kept"),
        total("docs", gone).alias("removed"),
        total("docs", lambda fails: (fails.bitwiseAND(own) != 0) & (fails.bitwiseAND(before) != 0)).alias("redundant"),
        total("docs", lambda fails: fails == own).alias("unique_fails"),
        total("good", gone).alias("good_lost"),
        total("toxic", gone).alias("toxic_lost"),
        shares.alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the default filters and exact repeats over all documents, by source."""
    counts = text_counts(corpus_table(spark, folder, "documents"))
    return audit_orders(failure_sets(counts, corpus_table(spark, folder, "labels")), [*FILTERS, REPEATS])
