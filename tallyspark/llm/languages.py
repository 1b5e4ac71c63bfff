"""Tell the language of texts by their character n-grams.

A sparse multinomial logistic regression on TF-IDF n-grams, trained by
follow-the-regularised-leader with an elastic-net penalty; its confidence is
then calibrated by one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.linear import FollowTheLeader, softmax, temperature
from tallyspark.llm.tables import corpus_table, held_out
from tallyspark.session import ship_package

BUCKETS = 1 << 15
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"
# Multipliers that spread n-grams of one to three characters over the buckets.
_SPREAD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket of n-grams (1 to 3 characters, lower case) occurs in a whole text."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    total = np.zeros(BUCKETS, np.int64)
    mixed = np.zeros(len(points), np.uint32)
    for n in range(min(3, len(points))):
        mixed = (mixed[: len(points) - n] ^ points[n:]) * _SPREAD[n]
        total += np.bincount(mixed >> np.uint32(17), minlength=BUCKETS)
    return total


def weigh(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets a text has, and their TF-IDF at unit length."""
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * idf[at]
    return at, values / (np.linalg.norm(values) or 1.0)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and how many of them have each bucket; one small row per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                seen += ngram_counts(text.as_py()) > 0
                rows += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1), pa.int32()), pa.array(np.append(seen[at], rows))], ["bucket", "n"])

    found = texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(BUCKETS + 1, np.int64)
    frequencies[found["bucket"]] = found["n"]
    return int(frequencies[-1]), frequencies[:-1]


def train_languages(documents: DataFrame, may_learn: Column, rows_per_language: int = 400, epochs: int = 4) -> dict | None:
    """Fit the classifier on ``doc_id, text, lang`` rows where ``may_learn`` holds; None if no such row has a text and a language.

    Document frequencies cover all those rows. The regression itself sees a
    sample of about ``rows_per_language`` rows of each language, chosen by a
    hash of the doc_id; a fifth of it only sets the temperature.
    """
    rows = documents.filter(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    languages = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not languages:
        return None
    total, frequencies = document_frequencies(rows.select("text"))
    idf = np.log((1 + total) / (1 + frequencies)) + 1
    share = F.lit(1.0)
    for lang, n in languages.items():
        share = F.when(F.col("lang") == lang, min(1.0, rows_per_language / n)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [weigh(ngram_counts(t.as_py()), idf) for t in batch.column("text")]
            at = pa.array([r[0].astype(np.int32) for r in rows], pa.list_(pa.int32()))
            values = pa.array([r[1].astype(np.float32) for r in rows], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), at, values], ["lang", "at", "values"])

    sample = rows.filter(draw < share).mapInArrow(features, "lang string, at array<int>, values array<float>").toPandas()
    names = sorted(languages)
    classes = sample["lang"].map(names.index).to_numpy()
    order = np.random.default_rng(7).permutation(len(sample))
    fit, rest = order[len(order) // 5 :], order[: len(order) // 5]
    model, target = FollowTheLeader(BUCKETS, len(names)), np.eye(len(names))
    for _ in range(epochs):
        for i in fit:
            model.learn(np.asarray(sample["at"][i]), np.asarray(sample["values"][i], np.float64), target[classes[i]])
    weights = model.weights()
    logits = np.array([np.asarray(sample["values"][i], np.float64) @ weights[np.asarray(sample["at"][i])] for i in rest]).reshape(-1, len(names))
    return {"names": names, "idf": idf, "weights": weights, "temperature": temperature(logits, classes[rest])}


def predict_languages(documents: DataFrame, model: dict | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from its whole text.

    Text that is null or has no letter, and any text if there is no model, is
    ``und`` with score 0. Repeated rows give repeated results.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            langs, scores = [], []
            for t in batch.column("text"):
                t = t.as_py()
                if m is None or t is None or not LETTER.search(t):
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                at, values = weigh(ngram_counts(t), m["idf"])
                p = softmax(values @ m["weights"][at] / m["temperature"])
                langs.append(m["names"][int(p.argmax())])
                scores.append(float(p.max()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(predict, f"doc_id {dict(rows.dtypes)['doc_id']}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from the documents outside the held-out fold."""
    documents = corpus_table(spark, folder, "documents")
    ship_package(spark)
    model = train_languages(documents, ~held_out(F.col("doc_id")))
    found = predict_languages(documents, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
