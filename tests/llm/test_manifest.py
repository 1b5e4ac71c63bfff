"""The hash tree against one that is built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each node its siblings from the lowest level to the highest."""
    above, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for n, i in enumerate(at):
            above[n] += [s for k, s in enumerate(nodes[i // 8 * 8 : i // 8 * 8 + 8]) if k != i % 8]
        nodes, at = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], above


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 9, "": 1, "b": 600, "é": 64}, {"a": 4200}])
def test_tree_equals_plain_python(spark, sizes):
    rows, i = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            i += 1
            rows.append((i * 7919 % 100_003, lang, digest(str(i)), digest(str(i), "x") if i % 3 == 0 else digest(str(i))))
    got = {r.id: r for r in manifest.prove_records(spark.createDataFrame(rows, "id long, tree string, leaf string, offered string")).collect()}
    groups = sorted(sizes, key=lambda k: (k is not None, (k or "").encode()))
    subtrees = {g: sorted(r for r in rows if r[1] == g) if g is not None else sorted((r for r in rows if r[1] is None), key=lambda r: r[0]) for g in groups}
    climbed = {g: climb([r[2] for r in of]) for g, of in subtrees.items()}
    root, tops = climb([climbed[g][0] for g in groups])
    assert len(got) == len(rows)
    for g, top in zip(groups, tops, strict=True):
        for row, siblings in zip(subtrees[g], climbed[g][1], strict=True):
            r = got[row[0]]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (row[2], climbed[g][0], root, digest(*siblings, *top))
            assert r.verified == (row[2] == row[3]) == (r.folded_root == root)


def test_folding_equals_hashing_anew():
    children = [digest(str(n)).encode() for n in range(5)]
    parent = manifest.Parent(children)
    for slot in range(5):
        changed = children[:slot] + [b"0" * 64] + children[slot + 1 :]
        assert parent.folded(slot, b"0" * 64) == manifest.Parent(changed).digest


def test_odd_records(spark):
    # Repeated records stay, nulls have a digest of their own, and no records give no rows.
    rows = spark.createDataFrame([(1, None, ""), (1, None, ""), (None, "é", None)], "id long, lang string, text string")
    sealed = rows.select("id", F.col("lang").alias("tree"), manifest.seal([F.col("id"), F.col("lang"), F.col("text")]).alias("leaf"))
    got = manifest.prove_records(sealed.withColumn("offered", F.col("leaf"))).collect()
    assert sorted(r.leaf for r in got) == sorted([digest("1:1-0:")] * 2 + [digest("-2:é-")]) and all(r.verified for r in got)
    assert manifest.prove_records(sealed.withColumn("offered", F.col("leaf")).limit(0)).collect() == []
