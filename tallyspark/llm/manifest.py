"""A manifest of a dataset as a hash tree, and proofs that single records belong to it.

Each record is a leaf; every eight neighbours share a parent, up to one root
digest for the whole dataset. A parent keeps a copy of its hash state before
each child slot, so a changed record is folded up to the root by resuming the
states on its way with the replacement and the siblings to the right only.

Leaves are handled in bunches of 512 neighbours, each in one task; the tops of
the bunches are the nodes of the next, 512 times smaller pass.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import corpus_table, cut
from tallyspark.session import ship_package

FANOUT, HEIGHT = 8, 3
SPAN = FANOUT**HEIGHT

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def seal(values: list[Column]) -> Column:
    """The SHA-256 of a record in hex: each value as its length in bytes, a colon and its text; a null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Parent:
    """The digest of up to eight children, with a copy of the hash state before each of them."""

    def __init__(self, children: list[bytes]):
        self.children, self.states, state = children, [], sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def folded(self, slot: int, child: bytes) -> bytes:
        """The digest with another child in the slot."""
        state = self.states[slot].copy()
        state.update(b"".join([child, *self.children[slot + 1 :]]))
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return b"".join(self.children[:slot] + self.children[slot + 1 :])


def grow(nodes: list[bytes], size: int) -> tuple[list[list[Parent]], bytes]:
    """The levels of parents over one bunch of a tree of ``size`` nodes, and the digest on top of them."""
    levels = []
    while size > 1 and len(levels) < HEIGHT:
        levels.append([Parent(nodes[at : at + FANOUT]) for at in range(0, len(nodes), FANOUT)])
        nodes, size = [p.digest for p in levels[-1]], -(-size // FANOUT)
    return levels, nodes[0]


def way_up(levels: list[list[Parent]], at: int) -> list[tuple[Parent, int]]:
    """Each parent above a node of the bunch, and the slot that the way comes from."""
    return [(level[at // FANOUT ** (n + 1)], at // FANOUT**n % FANOUT) for n, level in enumerate(levels)]


def numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """Leaves with their place ``at`` in their tree, counted from 0, and the tree's ``size``.

    Rows are dealt in ranges of tree and order, so a tree with most of all rows
    spreads over many tasks; only one count per range and tree meets in one place.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = cut(ranged.withColumn("place", F.monotonically_increasing_id())).withColumn("stretch", F.shiftright("place", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = placed.groupBy("tree", "stretch").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    shifts = stretches.select("tree", "stretch", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return placed.join(shifts, ["tree", "stretch"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "stretch", "shift")


def _bunch() -> Column:
    return F.floor(F.col("at") / SPAN).alias("bunch")


def _tops(bunch: pd.DataFrame) -> pd.DataFrame:
    bunch = bunch.sort_values("at")
    size = int(bunch["size"].iloc[0])
    top = grow([d.encode() for d in bunch["leaf"]], size)[1]
    return pd.DataFrame({"tree": bunch["tree"].iloc[:1], "at": bunch["at"].iloc[0] // SPAN, "size": -(-size // SPAN), "leaf": top.decode()})


def _ways(bunch: pd.DataFrame) -> pd.DataFrame:
    bunch = bunch.sort_values("at")
    levels, top = grow([d.encode() for d in bunch["leaf"]], int(bunch["size"].iloc[0]))
    ways = [way_up(levels, at % SPAN) for at in bunch["at"]]
    return bunch[["tree", "at", "size"]].assign(
        slots=[[slot for _, slot in way] for way in ways], families=[[b"".join(p.children).decode() for p, _ in way] for way in ways], top=top.decode()
    )


def ways_to_root(nodes: DataFrame) -> DataFrame:
    """``tree, at, slots, families, root``: the slot and all children of each parent above a node, lowest first.

    ``nodes`` has ``tree, at, size, leaf``. Each pass leaves one node where there were 512.
    """
    passes = []
    while not nodes.filter("size > 1").isEmpty():
        ways = nodes.groupBy("tree", _bunch()).applyInPandas(_ways, "tree string, at long, size long, slots array<int>, families array<string>, top string")
        passes.append(cut(ways))
        nodes = passes[-1].filter(F.col("at") % SPAN == 0).select("tree", _bunch().alias("at"), F.ceil(F.col("size") / SPAN).alias("size"), F.col("top").alias("leaf"))
    above = nodes.select("tree", "at", F.array().cast("array<int>").alias("slots"), F.array().cast("array<string>").alias("families"), F.col("leaf").alias("root"))
    for ways in reversed(passes):
        higher = above.select("tree", F.col("at").alias("bunch"), F.col("slots").alias("more"), F.col("families").alias("others"), "root")
        above = ways.withColumn("bunch", _bunch()).join(higher, ["tree", "bunch"]).select(
            "tree", "at", F.concat("slots", "more").alias("slots"), F.concat("families", "others").alias("families"), "root"
        )
    return above


def _prove(bunch: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    bunch, above = bunch.sort_values("at"), above.iloc[0]
    levels, _ = grow([d.encode() for d in bunch["leaf"]], int(bunch["size"].iloc[0]))
    families = [[f[n : n + 64].encode() for n in range(0, len(f), 64)] for f in above["families"]]
    shared = [(Parent(family), int(slot)) for family, slot in zip(families, above["slots"], strict=True)]
    rest = b"".join(parent.siblings(slot) for parent, slot in shared)
    proofs, roots = [], []
    for at, node in enumerate(d.encode() for d in bunch["offered"]):
        way = way_up(levels, at)
        proofs.append(sha256(b"".join([parent.siblings(slot) for parent, slot in way] + [rest])).hexdigest())
        for parent, slot in way + shared:
            node = parent.folded(slot, node)
        roots.append(node.decode())
    return bunch[["id", "leaf"]].assign(subroot=above["subroot"], root=above["root"], proof_sha256=proofs, folded_root=roots)


def prove_records(records: DataFrame) -> DataFrame:
    """Build the hash tree of all records and fold each offered digest up to its root.

    ``records`` has ``id``; ``tree``, the group whose records form a subtree of
    their own (null is a group, and comes first); ``leaf``, the record's digest;
    and ``offered``, the digest of the record as it is found now. Returns ``id,
    leaf, subroot, root, proof_sha256, folded_root, verified``: the proof digests
    the siblings on the way to the root, and ``verified`` tells whether the
    offered digest leads to the root. Records are in order of id, then digest, so
    repeated ones stay and ties have one order. No records give no rows.
    """
    ship_package(records.sparkSession)
    # A text in front of each name keeps a null group apart from an empty one, and first.
    named = records.select("id", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")).alias("tree"), "leaf", "offered")
    leaves = cut(numbered(cut(named), "id", "leaf", "offered"))
    tops = leaves.select("tree", "at", "size", "leaf").groupBy("tree", _bunch()).applyInPandas(_tops, "tree string, at long, size long, leaf string")
    ways = cut(ways_to_root(cut(tops)))
    # One row for each group; their subroots are the leaves of the uppermost tree.
    groups = ways.filter("at = 0").select(F.col("tree").alias("group"), F.lit("").alias("tree"), F.col("root").alias("leaf"))
    groups = cut(groups.withColumn("at", F.row_number().over(Window.orderBy("group")).cast("long") - 1).withColumn("size", F.count("*").over(Window.partitionBy("tree"))))
    upper = ways_to_root(groups.drop("group")).join(groups.select("group", "at"), "at")
    upper = upper.select(F.col("group").alias("tree"), F.col("slots").alias("more"), F.col("families").alias("others"), F.col("root").alias("whole"))
    above = ways.join(upper, "tree").select(
        "tree", F.col("at").alias("bunch"), F.concat("slots", "more").alias("slots"), F.concat("families", "others").alias("families"), F.col("root").alias("subroot"), F.col("whole").alias("root")
    )
    kind = dict(records.dtypes)["id"]
    proven = leaves.withColumn("bunch", _bunch()).groupBy("tree", "bunch").cogroup(above.groupBy("tree", "bunch")).applyInPandas(
        _prove, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents by language, tried on documents of which a third have lost their capitals."""
    documents = corpus_table(spark, folder, "documents").select(*COLUMNS)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    found = F.when(changed, seal([F.col(c) for c in COLUMNS[:-1]] + [lowered]))
    whole = documents.select(F.col("doc_id").alias("id"), F.col("lang").alias("tree"), seal([F.col(c) for c in COLUMNS]).alias("leaf"), found.alias("offered"))
    return prove_records(whole.withColumn("offered", F.coalesce("offered", "leaf"))).withColumnRenamed("id", "doc_id")
