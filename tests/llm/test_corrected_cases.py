"""Cases that near rules get wrong: licences of one family, signs that are no letters, new letters, and hosts that only look like aliases."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import languages, licences, token_counts, toxicity, url_aliases


def test_near_licences_are_told_apart(spark):
    lines = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "Released under the GNU Affero General Public License v3.0": "AGPL-3.0",
        "Released under the GNU Lesser General Public License v3": "LGPL-3.0",
        "Licensed under the Apache License, Version 1.1": "Apache-1.1",
        "Licensed under the Apache License, Version 2.0, 2021 Someone": "Apache-2.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This file is not licensed under the MIT License.": None,
        "Released under the ISC License.": "ISC",
        "Released under the BSD 2-Clause License.": "BSD-2-Clause",
        "Released under the GNU General Public License v3.0": "GPL-3.0",
    }
    rows = spark.createDataFrame([(t,) for t in lines], "notice string")
    got = {r.notice: r.licence for r in licences.match_notices(rows, licences.known_notices(spark)).collect()}
    assert {t: got.get(t) for t in lines} == lines


def test_texts_without_letters_have_no_language(spark):
    texts = ["½ ① ²", "12 !", None, "the sea", "das meer"]
    docs = spark.createDataFrame([(i, t, l) for i, (t, l) in enumerate(zip(texts, ["en", "de", "en", "en", "de"]))], "doc_id long, text string, lang string")
    model = languages.train_languages(docs, F.lit(True))
    got = {r.doc_id: r.lang_pred for r in languages.predict_languages(docs, model).collect()}
    assert {got[0], got[1], got[2]} == {"und"} and {got[3], got[4]} <= {"en", "de"}


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_token_counts_of_any_code_points_equal_the_librarys():
    import json

    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, counts, rng = Tokenizer.from_file(file), token_counts.WordCounts(json.load(open(file, encoding="utf-8"))), random.Random(9)
    edges = [int(c, 16) for part in token_counts.NEWER_LETTERS.split() for c in part.split("-")] + [c for first, last, _ in token_counts.NEWER_CAPITALS for c in (first, last)]
    signs = [chr(c + d) for c in edges for d in (-1, 0, 1)] + [chr(c) for c in rng.choices([*range(0xD800), *range(0xE000, 0x110000)], k=3000)]
    texts = ["".join(rng.choice(signs) if rng.random() < 0.5 else rng.choice("ab 1é́") for _ in range(12)) for _ in range(3000)]
    assert [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)] == [counts.text(t) for t in texts]


def test_hosts_without_links_are_no_aliases(spark):
    pages = spark.createDataFrame([(1, "http://m.org/a", ""), (2, "http://www.org/a", ""), (3, "http://www.org/b", '<link rel="canonical" href="http://m.org/a">')], "page_id long, url string, html string")
    rules = spark.createDataFrame([("block", "m.org", "/a")], "action string, host string, path string")
    got = {r.page_id: r.verdict for r in url_aliases.judge_urls(pages, rules, url_aliases.page_links(pages)).collect()}
    assert got == {1: "block", 2: "allow", 3: "block"}


def test_marks_of_one_kind_outlive_many_voters_for_another():
    # Made-up votes: 30 voters know one kind of toxic row, none knows the other.
    rng = np.random.default_rng(3)
    toxic = np.repeat([1, 1, 0], [40, 60, 900])
    votes = (rng.random((1000, 30)) < np.repeat([0.4, 0.0, 0.001], [40, 60, 900])[:, None]).astype(float)
    belief = toxicity.label_model(np.column_stack([votes, toxic]), np.where(toxic == 1, 0.9, 0.1), trust=toxicity.MARKS_RIGHT)
    assert (belief[toxic == 1] > 0.5).all() and (belief[toxic == 0] < 0.5).all()
