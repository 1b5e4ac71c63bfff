"""The corpus jobs against libraries, brute force and round trips, on small rows with odd ones among them.

All texts, chats and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import hamming_search, languages, leaks, licences, ngram_join, piece_codec, reply_trees, token_counts, toxicity, url_aliases
from tallyspark.llm.components import connected_components

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
ODD = ["", " ", "a  b\n\nc ", "日本語 テキスト 😀\x01", "<s> </s> <|endoftext|>", "x" * 3000, "\n", "é" * 50, "İ ΟΔΟΣ\x85 it's WE'LL", "a\x1cb 1234 ½"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def docs(spark, texts):
    # A column that clashes with the jobs' own names must not disturb them.
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


@needs_tokenizers
def test_token_counts_equal_the_librarys(spark):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    got = {r.doc_id: r for r in token_counts.count_tokens(docs(spark, [*ODD, None]), file, limit=50).collect()}
    for i, text in enumerate([*ODD, ""]):
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len(text.encode()), n > 50)


@needs_tokenizers
def test_pieces_score_best_and_decode_exactly(spark):
    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    got = piece_codec.encode_texts(docs(spark, [*ODD, None]), file).collect()
    assert len(got) == len(ODD) + 1 and all(r.decoded_exactly and r.n_pieces == len(r.piece_ids) for r in got)
    pieces = piece_codec.load_pieces(file)
    codec, known = piece_codec.Codec(pieces), {w: i for i, w in enumerate(pieces.written)}
    for word in ["the", "hello", "unthinkable"]:
        text, best = f" {word}", [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[at] + pieces.scores[known[text[at:end].encode()]] for at in range(end) if text[at:end].encode() in known))
        assert sum(pieces.scores[codec.encode([word])[0]]) == pytest.approx(best[-1])


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    shared, texts = words(rng, 60), [None, "", "one two", "One two", "a b c d e", *(" ".join(words(rng, 40)) for _ in range(10))]
    for size in (12, 30, 200):
        base = words(rng, size)
        for changes in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for at in rng.sample(range(size), min(changes, size)):
                copy[at] = "new" + str(rng.random())
            texts.append(" ".join(copy))
    texts += [" ".join(shared + words(rng, 12)) for _ in range(30)]
    sets = [set(ngram_join.shingles(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_leaks_are_found_through_changed_words(spark):
    rng = random.Random(5)
    items = [words(rng, n) for n in (10, 20, 40, 60) for _ in range(10)]
    texts = [None, "", *(" ".join(words(rng, 300)) for _ in range(20))]
    for item in items:
        copy = list(item)
        for at in rng.sample(range(len(item)), len(item) // 12):
            copy[at] = "changed"
        texts.append(" ".join(words(rng, 50) + copy + words(rng, 50)).upper())
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(99, None), (98, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs(spark, texts), benchmark).collect()}
    planted = {(22 + i, i) for i in range(len(items))}
    assert found <= planted and len(found) >= 0.95 * len(planted)


def test_leaks_are_found_with_every_fifth_word_edited(spark):
    rng = random.Random(6)
    items = [words(rng, n) for n in (3, 5, 8, 10, 15, 20, 35, 60) for _ in range(25)]
    texts = []
    for item in items:
        copy = list(item)
        for at in sorted(rng.sample(range(len(item)), len(item) // 5), reverse=True):
            copy[at : at + 1] = rng.choice([["changed"], [], [copy[at], "added"]])
        texts.append(" ".join(words(rng, 30) + copy + words(rng, 30)))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in leaks.find_leaks(docs(spark, texts), benchmark).collect()}
    assert set(found) == {(i, i) for i in range(len(items))}
    assert all(r.n_words == len(items[i]) and r.distance <= r.n_words // 5 and abs(r.word_at - 30) <= r.n_words // 5 for (i, _), r in found.items())


def test_chats_read_back_and_the_best_branch_is_kept(spark):
    text = "</s>[INST] ok [/INST] <\\s> \\"
    flat = spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", text), (2, None, None, None)], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in reply_trees.formatted_conversations(spark, flat).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(f"user\n{text}\nassistant\n{text}\n".encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (2, len(text), hashlib.sha256(text.encode()).hexdigest())
    assert (got[2].n_turns, got[2].loss_chars) == (1, 0) and got[1].formatted.count("</s>") == 2
    tree = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9), (1, 4, 3, "user", "thanks", 0.9), (1, 9, 8, "user", "lost", 1.0)]
    messages = spark.createDataFrame(tree, "tree long, node long, parent long, role string, text string, score double")
    assert [r.formatted for r in reply_trees.format_paths(messages).collect()] == ["<s>user\nq</s><s>assistant\ngood</s><s>user\nthanks</s>"]
    assert reply_trees.format_paths(messages, keep=5).count() == 2


def test_nearest_vectors_equal_brute_force(spark):
    x = np.random.default_rng(1).standard_normal((400, 16))
    x[7] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = hamming_search.search(vectors, vectors.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    unit, hits = x / np.linalg.norm(x, axis=1)[:, None], 0
    for q in range(0, 400, 20):
        cosine = unit @ unit[q]
        cosine[q] = -2
        own = [r for r in got if r.query_id == q]
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and all(abs(r.score - cosine[r.vec_id]) < 1e-12 for r in own)
        hits += len({r.vec_id for r in own} & set(np.argsort(-cosine)[:5].tolist()))
    assert hits >= 0.9 * 100 and max(r.query_id for r in got) == 380
    assert hamming_search.search(vectors.limit(0), vectors.limit(0)).count() == 0


def test_languages_and_toxicity_are_learned(spark):
    rng = random.Random(9)
    stems = {"aa": ["lor", "mir", "tal"], "bb": ["kez", "poz", "wix"]}
    texts = [(i, " ".join(rng.choice(stems[lang]) + rng.choice("aeiou") for _ in range(30)) + (" you idiot scum" if i % 5 == 1 else ""), lang, int(i % 5 == 1)) for i in range(300) for lang in [("aa", "bb")[i % 2]]]
    rows = spark.createDataFrame(texts + [(900, None, "aa", 0), (901, "12 !", "bb", 0), (902, "", None, None)], "doc_id long, text string, lang string, toxic int")
    learn = F.col("doc_id") < 200
    found = {r.doc_id: r for r in languages.predict_languages(rows, languages.train_languages(rows, learn)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in texts) and {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(rows, toxicity.train_toxicity(rows.drop("toxic"), rows.select("doc_id", "toxic"), learn)).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, _, toxic in texts) and scores[900] < 0.5
    assert languages.train_languages(rows.limit(0), learn) is None and {r.score for r in toxicity.score_toxicity(rows, None).collect()} == {0.0}


def test_licences_are_inherited_from_the_nearest_directory(spark):
    mit, gpl = "x\nReleased under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    tree = [("LICENSE", mit), ("a/f", "code"), ("a/b/COPYING", gpl), ("a/b/c/f", None), ("a/b/g", mit), ("f", "our licence to sing"), (None, "code")]
    files = spark.createDataFrame(tree, "path string, text string")
    got = {r.path: (r.licence, r.basis) for r in licences.scan_licences(files, licences.known_notices(spark)).collect()}
    assert got == {
        "LICENSE": ("MIT", "notice"), "a/f": ("MIT", "directory"), "a/b/COPYING": ("GPL-3.0", "notice"), "a/b/c/f": ("GPL-3.0", "directory"),
        "a/b/g": ("MIT", "notice"), "f": ("MIT", "directory"), None: (None, None),
    }


def test_notices_count_in_long_lines_and_large_corpora(spark):
    rng = random.Random(8)
    named = [(f"n{i}", f"Copyright {name}. Released under the MIT License.") for i, name in enumerate(words(rng, 300))]
    around = " ".join(words(rng, 200))
    tree = [*named, ("long", f"{around} Licensed under the Apache License, Version 2.0 {around}"), ("other", "Released under the Unheard License."), ("talk", f"the license {around}")]
    files = spark.createDataFrame(tree, "path string, text string")
    got = {r.path: (r.licence, r.similarity) for r in licences.scan_licences(files, licences.known_notices(spark)).collect()}
    assert got == {path: ("MIT", 1.0) for path, _ in named} | {"long": ("Apache-2.0", 1.0), "other": (None, None), "talk": (None, None)}


def test_spdx_headers_hold_against_the_directory(spark):
    headers = {
        "GPL-3.0-only": "GPL-3.0", "Apache-2.0": "Apache-2.0", "MPL-2.0": "MPL-2.0", "BSD-3-Clause": "BSD-3-Clause", "LGPL-2.1-or-later": "LGPL-2.1", "GPL-2.0+": "GPL-2.0",
        "(MIT OR Apache-2.0)": "(MIT OR Apache-2.0)", "GPL-2.0-only WITH Classpath-exception-2.0": "GPL-2.0 WITH Classpath-exception-2.0",
    }
    tree = [("LICENSE", "Released under the MIT License."), ("plain", "code"), *((f"src/{h}", f"/* SPDX-License-Identifier: {h} */\ncode") for h in headers)]
    got = licences.scan_licences(spark.createDataFrame(tree, "path string, text string"), licences.known_notices(spark)).collect()
    assert {r.path: (r.licence, r.basis) for r in got} == {"LICENSE": ("MIT", "notice"), "plain": ("MIT", "directory")} | {f"src/{h}": (name, "notice") for h, name in headers.items()}


def test_urls_follow_rules_then_aliases(spark):
    link = '<link rel="canonical" href="https://bad.example.net/es/1">'
    pages = spark.createDataFrame(
        [(1, "https://A.Example.com/en/1?q", ""), (2, "http://www.example.com/en/", ""), (3, "https://copy.example.org/x#t", link), (4, "https://bad.example.net/es/1", ""), (5, None, None), (6, "no scheme", ""), (7, "https://example.com", "")],
        "page_id long, url string, html string",
    )
    rules = spark.createDataFrame(url_aliases.DEFAULT_RULES, "action string, host string, path string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_aliases.judge_urls(pages, rules, url_aliases.page_links(pages)).collect()}
    assert got == {
        1: ("a.example.com", "/en/1", "example.com/en/", "block"), 2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("copy.example.org", "/x", None, "block"), 4: ("bad.example.net", "/es/1", "net/es/", "block"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("example.com", "", None, "allow"),
    }


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
