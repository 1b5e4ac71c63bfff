"""Find passages of benchmark items in documents, also where some words were changed.

Words are the symbols, and an item may differ from the passage in so many of
them. Cut into one part more than that, an item has at least one part that no
edit touched: every document that contains the item has this part word for
word. Parts are looked up by hashes, and around each the edit distance of the
whole item is computed, so no passage within the tolerance is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import corpus_table
from tallyspark.session import ship_package

# Words of a part that its hash covers; the edit distance looks at the rest.
PART_WORDS = 8
# Items looked for in one pass over the documents; a longer list takes more passes.
ITEMS_PER_PASS = 20_000
REMEMBERED = 600_000
# Words of text compared with an item at once.
BLOCK_WORDS = 200_000
_EDGES = b".,;:!?\"'()[]*#&%$|"


class _WordHash(dict):
    """A word's hash, without case and outer punctuation."""

    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh3_64_intdigest(word.strip(_EDGES) or word)
        return h


_hashes = _WordHash()


def word_hashes(text: str | None) -> np.ndarray:
    words = text.encode().lower().split() if text else []
    if len(_hashes) > REMEMBERED:
        _hashes.clear()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def run_keys(x: np.ndarray, sizes: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each size, in order, a key of every run of so many words."""
    key = x
    for n in range(1, max(sizes, default=0) + 1):
        if n > 1:
            key = key[:-1] * np.uint64(0x9E3779B97F4A7C15) + x[n - 1 :] * np.uint64(0xC2B2AE3D27D4EB4F)
        if n in sizes:
            yield n, key


def edit_distances_within(item: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``texts``, the smallest edit distance of the item to any stretch of it, and where that stretch ends."""
    reach = np.arange(texts.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(texts), len(reach)), np.int32)
    for n, word in enumerate(item, 1):
        new = np.full_like(row, n)
        np.minimum(row[:, 1:] + 1, row[:, :-1] + (texts != word), out=new[:, 1:])
        # An inserted word costs one more than the cell to its left.
        row = np.minimum.accumulate(new - reach, axis=1) + reach
    return row.min(axis=1), row.argmin(axis=1)


class Items:
    """Benchmark items with the keys of their parts."""

    def __init__(self, ids: list, texts: list[str], tolerance: float = 0.2):
        kept = [(i, w) for i, w in zip(ids, map(word_hashes, texts), strict=True) if len(w)]
        self.ids, self.words = [i for i, _ in kept], [w for _, w in kept]
        self.allowed = [int(tolerance * len(w)) for w in self.words]
        parts, begin = [], 0
        for item, (words, spare) in enumerate(zip(self.words, self.allowed, strict=True)):
            ends = [n * len(words) // (spare + 1) for n in range(spare + 2)]
            parts += [(min(high - low, PART_WORDS), begin + low, item, low) for low, high in pairwise(ends)]
            begin += len(words)
        size, at, item, offset = np.array(parts, np.int64).reshape(-1, 4).T
        self.tables = {}
        for n, key in run_keys(np.concatenate([*self.words, np.zeros(0, np.uint64)]), set(size.tolist())):
            of = np.flatnonzero(size == n)
            of = of[np.argsort(key[at[of]], kind="stable")]
            keys, short = key[at[of]], np.zeros(1 << 20, bool)
            short[(keys >> np.uint64(44)).astype(np.int64)] = True
            self.tables[n] = short, keys, item[of], offset[of]

    def candidates(self, x: np.ndarray) -> np.ndarray:
        """``item, start, at`` in order: the text has a part of the item at ``at``, so the item would begin about at ``start``."""
        found = [np.zeros((0, 3), np.int64)]
        for n, key in run_keys(x, set(self.tables)):
            short, keys, item, offset = self.tables[n]
            at = np.flatnonzero(short[(key >> np.uint64(44)).astype(np.int32)])
            low = np.searchsorted(keys, key[at], "left")
            many = np.searchsorted(keys, key[at], "right") - low
            part = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
            at = np.repeat(at, many)
            found.append(np.column_stack([item[part], at - offset[part], at]))
        found = np.concatenate(found)
        return found[np.lexsort(found.T[::-1])]

    def find(self, texts: list[np.ndarray]) -> np.ndarray:
        """``text, item, word_at, distance``: the nearest, then first, passage of each item in each text that contains it."""
        # A word that no item has keeps runs from reaching into the next text.
        x = np.concatenate([w for t in texts for w in (t, np.zeros(1, np.uint64))])
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        begins = ends - [len(t) for t in texts]
        hits = [np.zeros((0, 4), np.int64)]
        pairs = self.candidates(x)
        for of in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1) if len(pairs) else ():
            item, text = of[0, 0], np.searchsorted(ends, of[:, 2], "right")
            # Several parts found in place give the same start.
            kept = np.flatnonzero(np.append(True, (np.diff(of[:, 1]) != 0) | (np.diff(text) != 0)))
            start, text = of[kept, 1], text[kept]
            words, spare = self.words[item], self.allowed[item]
            around, own = np.arange(-spare, len(words) + spare), np.sort(words)
            rows = max(1, BLOCK_WORDS // len(around))
            for n in range(0, len(start), rows):
                s, t = start[n : n + rows], text[n : n + rows]
                at = s[:, None] + around
                near = np.where((at >= begins[t, None]) & (at < ends[t, None]), x[at.clip(0, len(x) - 1)], np.uint64(0))
                # An edit can replace one word only, so most words have to be the item's.
                known = own[np.searchsorted(own, near).clip(max=len(own) - 1)] == near
                likely = np.flatnonzero(known.sum(axis=1) >= len(words) - spare)
                distance, end = edit_distances_within(words, near[likely])
                s, t = s[likely], t[likely]
                word_at = (s - spare + end - len(words) - begins[t]).clip(min=0)
                hits.append(np.column_stack([t, np.full_like(t, item), word_at, distance])[distance <= spare])
        found = np.concatenate(hits)
        found = found[np.lexsort((found[:, 2], found[:, 3], found[:, 1], found[:, 0]))]
        return found[np.unique(found[:, :2], axis=0, return_index=True)[1]]


def find_leaks(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", tolerance: float = 0.2) -> DataFrame:
    """``doc_id, item_id, word_at, n_words, distance``: benchmark items that documents contain.

    An item counts as contained if some stretch of the whole text turns into it
    by changing, adding or dropping at most ``tolerance`` of its words;
    ``distance`` is their number and ``word_at`` about where the stretch begins. Case
    and punctuation at word edges do not matter. One row per document row and item.
    Null texts contain nothing, and items without a word are in no text. Short
    items are common phrases as well; ``n_words`` tells them apart.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).filter("text is not null")
    items = benchmark.select("item_id", "text").filter("text is not null").distinct()
    passes = max(1, ceil(items.count() / ITEMS_PER_PASS))
    kind, item_kind = dict(rows.dtypes)["doc_id"], dict(items.dtypes)["item_id"]
    found = None
    for n in range(passes):
        some = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == n).toPandas()
        shared = spark.sparkContext.broadcast((some["item_id"].tolist(), some["text"].tolist(), tolerance))

        def look(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            wanted = Items(*shared.value)
            for whole in batches:
                for at in range(0, whole.num_rows, 500):
                    batch = whole.slice(at, 500)
                    text, item, word_at, distance = wanted.find([word_hashes(t.as_py()) for t in batch.column("text")]).T
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(text)), pa.array([wanted.ids[i] for i in item], out.field("item_id").type)]
                        + [pa.array(v, pa.int32()) for v in (word_at, [len(wanted.words[i]) for i in item], distance)],
                        schema=out,
                    )

        out = pa.schema([("doc_id", rows.limit(0).toArrow().schema.field("doc_id").type), ("item_id", items.limit(0).toArrow().schema.field("item_id").type), ("word_at", pa.int32()), ("n_words", pa.int32()), ("distance", pa.int32())])
        part = rows.mapInArrow(look, f"doc_id {kind}, item_id {item_kind}, word_at int, n_words int, distance int")
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
