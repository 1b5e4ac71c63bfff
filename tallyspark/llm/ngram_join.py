"""Find near-duplicate texts: join documents whose word n-gram sets are similar by Jaccard.

The join is exact, and treats sets by their size. A small set is looked up by
all pairs of its rare n-grams, which few other sets share; a large one, whose
pairs would be too many, scans the list of sets behind each rare n-gram. The
size where one way gives over to the other comes from the cost of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.tables import corpus_table, cut, release
from tallyspark.session import ship_package

WORDS = 5
# Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 75
# So many n-grams of a set, those with the smallest hashes, show whether anything resembles it (all, if it has fewer).
DRAWN = 64
# The odds that a linked pair goes unseen among drawn n-grams; two n-grams have equal hashes about as often.
MISSED = 1e-18
# Up to so many set keys (16 MB) are broadcast to pick their texts; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000
REMEMBERED = 600_000
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class _WordHash(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


_hashes = _WordHash()


def shingles(text: str | None) -> np.ndarray:
    """The sorted hashes of a whole text's distinct word 5-grams.

    A-Z count as lower case and words end at ASCII white space. A text with
    fewer words has one n-gram, all its words; one without words has none.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.zeros(0, np.int64)
    if len(_hashes) > REMEMBERED:
        _hashes.clear()
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(h) - WORDS + 1)
    mixed = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(h))):
        mixed += h[k : k + n] * _MULTIPLIERS[k]
    # A last mixing makes the low bits, by which n-grams are drawn, depend on all words.
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique((mixed ^ (mixed >> np.uint64(32))).view(np.int64))


def _fingerprint(grams: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(grams.tobytes())


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and drawn n-grams of every set."""
    for batch in batches:
        sets = [shingles(t.as_py()) for t in batch.column("text")]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        drawn = pa.array([s[:DRAWN] for s in sets], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(map(_fingerprint, sets), pa.binary()), drawn], ["doc_id", "n", "fingerprint", "drawn"]
        )


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All n-grams of the chosen texts; a row whose text is not the chosen one is dropped."""
    for batch in batches:
        sets = [shingles(t.as_py()) for t in batch.column("text")]
        same = pa.array([_fingerprint(s) == f.as_py() for s, f in zip(sets, batch.column("fingerprint"), strict=True)], pa.bool_())
        out = pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(map(len, sets), pa.int32()), pa.array(sets, pa.list_(pa.int64()))], ["id", "n", "grams"]
        )
        yield out.filter(same)


def _needed(n: Column) -> Column:
    """The fewest n-grams a set of n shares with any partner."""
    return F.ceil(n * PERCENT / 100)


def least_met(drawn: int) -> int:
    """How many of its drawn n-grams a set shares with any partner, but for odds under MISSED.

    The smallest hashes of two sets together are a random part of their union,
    and at least PERCENT of those lie in both sets. By Chernoff's bound, fewer than
    the result do so with odds of at most exp(-drawn * divergence).
    """
    share = PERCENT / 100

    def divergence(p: float) -> float:
        return (p * log(p / share) if p else 0.0) + (1 - p) * log((1 - p) / (1 - share))

    return max((t for t in range(1, int(drawn * share)) if drawn * divergence((t - 1) / drawn) >= -log(MISSED)), default=0)


def with_company(sets: DataFrame) -> DataFrame:
    """The sets that some other set may resemble, as ``id``.

    A small set shows all its n-grams, as does any partner, so three quarters of them
    must be shared. A larger one must share ``least_met`` of those drawn.
    Most texts of a corpus stop here.
    """
    drawn = sets.select("id", "n", F.explode("drawn").alias("gram"))
    shared = drawn.groupBy("gram").count().filter("count > 1").select("gram")
    met = drawn.join(shared, "gram", "left_semi").groupBy("id", "n").agg(F.count("*").alias("met"))
    return met.filter(F.col("met") >= F.when(F.col("n") * 100 <= DRAWN * PERCENT, _needed(F.col("n"))).otherwise(least_met(DRAWN))).select("id")


def rare_grams(sets: DataFrame) -> DataFrame:
    """``id, n, alone, gram, place, lists``: the shared n-grams among the rarest of each set.

    Two linked sets always share one of their rarest n - needed + 1 n-grams, and two
    of their rarest n - needed + 2. N-grams of one set only come first in that order
    and lead nowhere; ``alone`` counts them. ``lists`` is the number of sets with the n-gram.
    """
    grams = sets.select("id", "n", F.explode("grams").alias("gram"))
    lists = grams.groupBy("gram").agg(F.count("*").alias("lists")).filter("lists > 1")
    shared = grams.join(lists, "gram").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("lists", "gram"))).alias("shared"))
    alone = F.col("n") - F.size("shared")
    room = (F.col("n") - _needed(F.col("n")) + 2 - alone).cast("int")
    placed = shared.withColumn("alone", alone).withColumn("room", room).filter("room > 0")
    return placed.select("id", "n", "alone", F.posexplode(F.slice("shared", F.lit(1), F.col("room"))).alias("at", "s")).select(
        "id", "n", "alone", "s.gram", (F.col("alone") + F.col("at") + 1).alias("place"), "s.lists"
    )


def size_boundary(rare: DataFrame) -> int:
    """The set size from which scanning lists costs less than enumerating pairs of n-grams.

    A pair costs one row. A scan costs a row and, as groups of copies are
    joined at one pivot, comparisons that grow with the logarithm of the list. Both costs are summed per power of two of the size, so a few dozen numbers reach the driver.
    """
    per_set = rare.groupBy("id", "n").agg(F.count("*").alias("k"), F.sum(F.log2("lists")).alias("scan"))
    power = F.floor(F.log2("n")).cast("int")
    costs = per_set.groupBy(power.alias("power")).agg(F.sum(F.expr("k * (k - 1) / 2")).alias("pairs"), F.sum("scan").alias("scan")).collect()
    costs = sorted((r["power"], r["pairs"], r["scan"]) for r in costs)
    cuts = [costs[0][0] if costs else 0] + [p + 1 for p, _, _ in costs]
    return 2 ** min(cuts, key=lambda c: sum(pairs if p < c else scan for p, pairs, scan in costs))


def posting_lists(rare: DataFrame, boundary: int) -> DataFrame:
    """``key, id, n, alone, most, large``: sets below the boundary under each pair of their rare n-grams, and all sets under single ones.

    ``most`` bounds what a set can share with one it first meets here: the
    n-grams of the key, and those that come later in its order.
    """
    single = rare.filter(F.col("place") <= F.col("n") - _needed(F.col("n")) + 1)
    lists = single.select("gram", "id", "n", "alone", (F.col("n") - F.col("place") + 1).alias("most"), (F.col("n") >= boundary).alias("large"), F.lit(False).alias("paired"))
    small = rare.filter(F.col("n") < boundary).groupBy("id", "n", "alone").agg(F.sort_array(F.collect_list(F.struct("place", "gram"))).alias("g"))
    pairs = F.flatten(
        F.transform(
            "g",
            lambda a, i: F.transform(
                F.slice("g", i + 2, F.size("g")),
                lambda b: F.struct(F.xxhash64(F.least(a.gram, b.gram), F.greatest(a.gram, b.gram)).alias("gram"), b.place.alias("place")),
            ),
        )
    )
    subsets = small.select("id", "n", "alone", F.inline(pairs)).select("gram", "id", "n", "alone", (F.col("n") - F.col("place") + 2).alias("most"), F.lit(True).alias("large"), F.lit(True).alias("paired"))
    return lists.unionByName(subsets).select(F.struct("gram", "paired").alias("key"), "id", "n", "alone", "most", "large")


def _may_link(x: str, y: str) -> Column:
    """Whether two sets that first meet in a list can share enough to link."""
    return F.expr(f"{100 + PERCENT} * least({x}most, {y}most) >= {PERCENT} * ({x}n + {y}n)")


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact check of ``a, b`` pairs: adds ``linked`` and ``distance`` (1 - Jaccard)."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("ga")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("grams").alias("gb")), "b"
    )
    shared = both.select("a", "b", F.size(F.array_intersect("ga", "gb")).alias("i"), (F.size("ga") + F.size("gb")).alias("total"))
    return shared.select("a", "b", F.expr(f"100L * i >= {PERCENT}L * (total - i)").alias("linked"), F.expr("1 - i / (total - i)").alias("distance"))


def pairs_across(listed: DataFrame, checked: DataFrame) -> DataFrame:
    """``a, b``: sets of different groups that meet in a list and may link, without the pairs in ``checked``.

    ``listed`` has ``key, id, n, most, large``, the set's group as ``part``, and
    itself and the list's pivot as ``a, b``. What a set can share
    here limits the size of its partners. Sets too large or too small for every
    other one leave the list before any pair is formed, and so do those without
    room for a partner of their own size from the smaller side. Pages that have
    most of a template in common, but not enough to link, thus never meet.
    """
    listed = listed.withColumn("room", F.expr(f"{100 + PERCENT}L * most div {PERCENT} - n"))
    bounds = listed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.min("n").alias("smallest"), F.max("room").alias("widest"))
    open_lists = bounds.filter("low <> high").select("key", "smallest", "widest")
    fitting = listed.join(open_lists, "key").filter("n <= widest and room >= smallest")
    placed = cut(fitting.join(checked, ["a", "b"], "left").select("key", "id", "n", "most", "large", "part", "room", "distance"))
    x, y = placed.alias("x"), placed.filter("room >= n").alias("y")
    near = (F.col("x.part") != F.col("y.part")) & (F.struct("x.n", "x.id") > F.struct("y.n", "y.id")) & (F.col("x.large") | F.col("y.large")) & _may_link("x.", "y.")
    near &= F.coalesce(F.abs(F.col("x.distance") - F.col("y.distance")) <= 1 - PERCENT / 100 + 1e-9, F.lit(True))
    met = x.join(y, (F.col("x.key") == F.col("y.key")) & near).select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"))
    return met.distinct().join(checked, ["a", "b"], "left_anti")


def link_sets(sets: DataFrame) -> DataFrame:
    """``node, component`` of all linked sets, without listing the pairs inside a group of copies.

    First every set is compared with one pivot per list, which joins large groups
    of near copies at once. The pivot is the set with the fewest n-grams of its own: edited
    copies have some, the text they come from has none. Then only sets of different groups in one
    list are compared, and of those only pairs whose distances to the pivot
    differ by no more than two linked sets may (Jaccard distance is a metric).
    """
    rare = cut(rare_grams(sets))
    lists = cut(posting_lists(rare, size_boundary(rare)))
    release(rare)
    pivots = lists.filter("large").groupBy("key").agg(F.min(F.struct("alone", "n", "id", "most")).alias("p"))
    listed = lists.join(pivots, "key").select(
        "key", "id", "n", "most", "large", F.greatest("id", "p.id").alias("a"), F.least("id", "p.id").alias("b"), F.col("p.n").alias("pivot_n"), F.col("p.most").alias("pivot_most")
    )
    stars = listed.filter(F.col("a") != F.col("b")).filter(_may_link("", "pivot_")).select("a", "b").distinct()
    checked = cut(compare(stars, sets))
    links = checked.filter("linked").select("a", "b")
    groups = connected_components(links, "a", "b")
    parted = listed.join(groups, listed.id == groups.node, "left").withColumn("part", F.coalesce("component", "id"))
    more = compare(pairs_across(parted, checked), sets).filter("linked").select("a", "b")
    linked = connected_components(links.unionByName(more), "a", "b")
    release(lists, checked)
    return linked


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Documents link when their sets of word 5-grams have a Jaccard similarity of
    at least 0.75; ``component_id`` is the smallest id reachable by links.
    Documents with equal sets are one set from the start. Null and blank texts
    have no n-grams and stay alone. Repeated rows give repeated results; rows
    with a null id link to nothing and get a null component.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = dict(texts.dtypes)["doc_id"]
    sketched = cut(texts.mapInArrow(_sketch, f"doc_id {kind}, n long, fingerprint binary, drawn array<long>"))
    sizes = cut(sketched.select("doc_id", "n", "fingerprint"))
    filled = sketched.filter("n > 0 and doc_id is not null")
    sets = cut(filled.groupBy("fingerprint", "n").agg(F.min(F.struct("doc_id", "drawn")).alias("s")).select("fingerprint", "n", F.col("s.doc_id").alias("id"), "s.drawn"))
    release(sketched)
    chosen = cut(sets.join(with_company(sets), "id").select("id", "fingerprint"))
    ids = cut(sets.select("fingerprint", "id"))
    release(sets)
    picked = F.broadcast(chosen) if chosen.count() <= BROADCAST_KEYS else chosen
    grams = texts.join(picked, texts.doc_id == picked.id).select("id", "fingerprint", "text")
    grams = cut(grams.mapInArrow(_whole, f"id {kind}, n int, grams array<long>").dropDuplicates(["id"]))
    release(chosen)
    groups = link_sets(grams)
    release(grams)
    parts = ids.join(groups, ids.id == groups.node, "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return sizes.select("doc_id", F.col("n").alias("n_shingles"), "fingerprint").join(parts, "fingerprint", "left").select(
        "doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(corpus_table(spark, folder, "documents"))
