"""Mixing: apportionment against a plain list of all quotients, and the promises of the mix."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallyspark.llm import mixing


def test_seats_go_to_the_highest_quotients():
    rng = random.Random(2)
    for _ in range(200):
        votes = [rng.choice([0, rng.randrange(1, 50), rng.randrange(1, 5000)]) for _ in range(rng.randrange(1, 12))]
        seats = rng.randrange(0, 60)
        quotients = sorted((-v / (2 * k + 1), n) for n, v in enumerate(votes) for k in range(seats) if v)
        want = np.bincount([n for _, n in quotients[:seats]], minlength=len(votes))
        assert mixing.apportion(np.array(votes), seats).tolist() == want.tolist()


def test_targets_stop_and_share_the_rest():
    # 5 : 2 : 1 of 1,000 words gives 625, 250 and 125; the first two stop at three times their size.
    assert mixing.targets(np.array([10.0, 50.0, 940.0]), np.array([5.0, 2.0, 1.0]), 3).tolist() == [30, 150, 820]
    assert mixing.targets(np.zeros(2), np.ones(2), 3).tolist() == [0, 0]


@pytest.mark.parametrize("shard", [1 << 20, 3000])
def test_mix_comes_near_its_targets(spark, shard):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "a", "b", "c", None]), rng.choice([0, 1, 40, 300, None])) for i in range(900)]
    rows += [(1000, "long", 20_000), (1001, "empty", 0), (1002, "unweighed", 50)]
    sized = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, size long, order string")
    weights = spark.createDataFrame([("a", 1), ("b", 5), ("c", 2), (None, 1), ("long", 1), ("empty", 3)], "source string, weight int")
    got = {r.doc_id: r for r in mixing.mix_sources(sized, weights, shard=shard).collect()}
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in got.values())
    total = sum(s or 0 for _, _, s in rows)
    for source in {s for _, s, _ in rows}:
        of = [got[i] for i, s, _ in rows if s == source]
        assert {r.source_size for r in of} == {sum(r.size for r in of)} and len({r.target for r in of}) == 1
        assert abs(sum(r.taken for r in of) - of[0].target) <= (32 if shard > 3000 else 96)
    assert sum({i: r.target for i, r in got.items() if i in {min(i for i, s, _ in rows if s == x) for x in {s for _, s, _ in rows}}}.values()) == pytest.approx(total)
    again = {r.doc_id: r for r in mixing.mix_sources(sized.repartition(5), weights, shard=shard).collect()}
    assert again == got
    assert mixing.mix_sources(sized.limit(0), weights).collect() == []


def test_weights_follow_code_points_with_null_last(spark):
    sources = spark.createDataFrame([("b",), (None,), ("é",), ("",), ("B",), ("b",)], "source string")
    got = {r.source: r.weight for r in mixing.cycled_weights(sources, (5, 2, 1)).collect()}
    assert got == {"": 5, "B": 2, "b": 1, "é": 5, None: 2}
