"""Near duplicates at the limit of similarity, and pages of one template that stay below it. All texts are made up."""

from __future__ import annotations

import random
from math import comb

from tallyspark.llm import ngram_join


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


def test_long_texts_at_the_limit_are_all_linked(spark):
    rng, rows, linked = random.Random(11), [], {}
    for pair in range(120):
        n = rng.choice([5, 9, 40, 100, 400, 1500])
        first = words(rng, n)
        # The second text goes on after the first; a few of them go on one word too far.
        last = (n - 4) * 100 // 75 - (n - 4) + (pair % 4 == 0)
        rows += [(2 * pair, " ".join(first)), (2 * pair + 1, " ".join(first + words(rng, last)))]
        linked[pair] = pair % 4 != 0
    got = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {p: got[2 * p + 1] == 2 * p for p in linked} == linked


def test_pages_of_one_template_below_the_limit_never_meet(spark):
    rng = random.Random(12)
    template = words(rng, 164)
    rows = [(i, 200, sorted(ngram_join.shingles(" ".join(template + words(rng, 40))).tolist())) for i in range(400)]
    sets = spark.createDataFrame(rows, "id long, n int, grams array<long>")
    rare = ngram_join.rare_grams(sets)
    lists = ngram_join.posting_lists(rare, 1).selectExpr("key", "id", "n", "most", "large", "id as part", "id as a", "0L as b")
    assert lists.count() > 400
    none = spark.createDataFrame([], "a long, b long, linked boolean, distance double")
    assert ngram_join.pairs_across(lists, none).count() == 0
    assert ngram_join.link_sets(sets).count() == 0


def test_edited_copies_are_joined_at_their_original(spark, monkeypatch):
    rng = random.Random(13)
    original, rows = words(rng, 300), []
    for i in range(80):
        copy = original[:]
        for place in rng.sample(range(5, 295), 7):
            copy[place : place + 1] = words(rng, 1)
        rows.append((i, " ".join(copy[:-1])))
    rows.append((80, " ".join(original)))
    compared, compare = [], ngram_join.compare
    monkeypatch.setattr(ngram_join, "compare", lambda pairs, sets: compared.append(pairs.count()) or compare(pairs, sets))
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}
    assert sum(compared) <= 2 * len(rows)


def test_odds_of_an_unseen_link_stay_below_the_limit():
    drawn, least = ngram_join.DRAWN, ngram_join.least_met(ngram_join.DRAWN)
    assert least > drawn // 5
    assert sum(comb(drawn, k) * 0.75**k * 0.25 ** (drawn - k) for k in range(least)) < ngram_join.MISSED
