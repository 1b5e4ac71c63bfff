"""Path choice in reply trees against plain Python, on made-up trees with circles and lost parents."""

from __future__ import annotations

import random

from tallyspark.llm import reply_trees

SCHEMA = "tree long, node long, parent long, score double"


def plain_paths(rows: list[tuple], keep: int) -> set[tuple]:
    out = set()
    for tree in {t for t, *_ in rows}:
        own = {n: (p, s) for t, n, p, s in rows if t == tree}
        ways = []
        for leaf in own.keys() - {p for p, _ in own.values()}:
            way, at = [leaf], own[leaf][0]
            while at in own and at not in way:
                way.append(at)
                at = own[at][0]
            if at is None:
                ways.append((-sum(own[n][1] or 0 for n in way) / len(way), leaf, way[::-1]))
        out |= {(tree, leaf, place, n) for _, leaf, way in sorted(ways)[:keep] for place, n in enumerate(way, 1)}
    return out


def test_best_paths_equal_plain_python(spark):
    rng, rows = random.Random(6), []
    for tree in [None, 1, 2, 3, 4]:
        for node in range(rng.randrange(1, 40)):
            parent = rng.choice([None, 999, *range(node)]) if node and rng.random() < 0.3 else (rng.randrange(node) if node else None)
            rows.append((tree, node, parent, rng.choice([None, 0.0, 0.5, 1.0, 2.0])))
    # 5 answers 6 and 6 answers 5; 7 hangs on them, and 8 answers itself.
    rows += [(9, 5, 6, 1.0), (9, 6, 5, 1.0), (9, 7, 6, 1.0), (9, 8, 8, 1.0), (9, 1, None, 0.0)]
    for keep in (1, 3):
        got = reply_trees.best_paths(spark.createDataFrame(rows, SCHEMA), keep).collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_paths(rows, keep)
    assert reply_trees.best_paths(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_chat_keeps_its_turns_in_order(spark):
    turns = spark.range(1000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('t', id) text")
    row = reply_trees.formatted_conversations(spark, turns).first()
    assert row.n_turns == 1000 and row.formatted.index("t998") < row.formatted.index("t999")
