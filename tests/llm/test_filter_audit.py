"""The filter audit against plain Python that runs every order of the filters over made-up texts."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tallyspark.llm import filter_audit


def fails(text: str) -> dict[str, bool]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }


def brute_force(rows: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    judged, out = [], set()
    for doc_id, text, part in rows:
        text = text or ""
        repeats = any((t or "") == text and i < doc_id for i, t, _ in rows)
        judged.append((part or "", doc_id, {f for f, bad in (fails(text) | {"E": repeats}).items() if bad}))
    for part in {p for p, _, _ in judged}:
        docs = [(i, f) for p, i, f in judged if p == part]
        removed = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = docs
            for step, own in enumerate(order, 1):
                gone = [i for i, f in left if own in f]
                failing = [i for i, f in docs if own in f]
                left = [(i, f) for i, f in left if own not in f]
                removed[own] += len(gone)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                alone = sum(f == {own} for _, f in docs)
                steps.append((part, "".join(order), step, len(left), len(gone), len(failing) - len(gone), alone, *lost))
        out |= {(*s, removed[s[1][s[2] - 1]]) for s in steps}
    return out


def test_every_order_equals_plain_runs(spark):
    rng = random.Random(5)
    texts = [None, "", " \t", "Ab " * 60, "x# " * 3, "é\x85ü　ß " * 40, "日本 語", "a\x0bb\x1cc"]
    for _ in range(40):
        words = [rng.choice(["a", "Bc", "d#", "éF", "ghi", str(rng.random())]) for _ in range(rng.choice([5, 49, 50, 51, 90]))]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += rng.choices(texts, k=25)
    rows = [(i, t, rng.choice([None, "", "hot", "hot", "cold"])) for i, t in enumerate(texts)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(rows), 2)}
    # A column that clashes with the job's own names must not disturb it.
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, digest int")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    sets = filter_audit.failure_sets(filter_audit.text_counts(docs), marks)
    got = [tuple(r) for r in filter_audit.audit_orders(sets, list("ABCDE")).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, labels)
    none = filter_audit.failure_sets(filter_audit.text_counts(docs.limit(0)), marks.limit(0))
    assert filter_audit.audit_orders(none, list("ABCDE")).collect() == []


def test_words_are_counted_across_blocks(monkeypatch):
    text = ("Ab é#  " * 9 + "long" * 30 + " \n" + "Ab").encode()
    whole = filter_audit.scan(text)
    assert whole == ([20, 10, len(text.decode()), 9], 3)
    for block in (1, 2, 3, 7, 64):
        monkeypatch.setattr(filter_audit, "BLOCK", block)
        assert filter_audit.scan(text) == whole
    assert filter_audit.scan(b"") == ([0, 0, 0, 0], 0)
