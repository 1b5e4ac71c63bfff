"""Score texts for toxicity by weak supervision.

Many simple voters, a word list and word beginnings that stand out among
marked texts, each say "toxic" or abstain. A generative label model estimates
how accurate every voter is and which of them only repeat each other, and turns
the votes on a text into one probability. A linear classifier learns those
probabilities from all words, and scores texts that no voter knows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.linear import FollowTheLeader, softmax
from tallyspark.llm.tables import corpus_table, held_out
from tallyspark.session import ship_package

# Common insults; each is one voter.
INSULTS = {
    "clown", "disgusting", "dumb", "filth", "freak", "garbage", "idiot", "loser", "moron", "pathetic",
    "pig", "scum", "stupid", "trash", "ugly", "vermin", "worthless",
    "abschaum", "arschloch", "dummkopf", "idioten", "connard", "salaud", "imbécile", "basura", "estúpido", "imbécil",
}
WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 20
# Word beginnings of these lengths are features beside the word itself.
BEGINNINGS = (5, 7)
REMEMBERED = 600_000
# The part of the marks that is taken to be right.
MARKS_RIGHT = 0.99999


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % BUCKETS


LISTED = bucket("<listed>")


def word_features(word: str) -> list[int]:
    """The buckets of a lower-case word: the word, its beginnings where it is longer, and one for all listed insults."""
    return [bucket(word)] + [bucket(f"{word[:n]}*") for n in BEGINNINGS if len(word) > n] + [LISTED] * (word in INSULTS)


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's distinct words, and how many of the words have each."""
    found = [b for w in set(WORD.findall(text.lower())) for b in word_features(w)]
    return np.unique(np.array(found, np.int64), return_counts=True)


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 20, trust: float | None = None) -> np.ndarray:
    """Probability that each row is toxic, from ``votes`` (rows by voters, 1 or 0), found by expectation-maximisation.

    ``start`` holds a first guess per row. Each round estimates how often every
    voter fires on toxic and on clean rows, then how the voters' errors are
    correlated within each of the two; a voter that others repeat counts for
    less, by the size of its correlations. With ``trust``, the last voter is known
    to be right on that part of the toxic and of the clean rows; without it, many
    like voters for one kind of toxic text could outvote the marks of all others.
    """
    belief = start.astype(float)
    for _ in range(rounds):
        weight = np.stack([belief, 1 - belief])
        mass = weight.sum(axis=1, keepdims=True)
        fires = (weight @ votes + 0.1) / (mass + 1.0)
        if trust:
            fires[:, -1] = trust, 1 - trust
        repeated = np.zeros((votes.shape[1],) * 2)
        for k in range(2):
            apart = (votes - fires[k]) * np.sqrt(weight[k])[:, None]
            spread = apart.T @ apart / (mass[k] + 1e-9)
            size = np.sqrt(np.diag(spread)) + 1e-9
            repeated += mass[k] / mass.sum() * np.abs(spread / np.outer(size, size))
        np.fill_diagonal(repeated, 1.0)
        share = 1 / np.where(repeated > 0.3, repeated, 0).sum(axis=1).clip(1)
        if trust:
            share[-1] = 1.0
        fired, silent = np.log(fires[0] / fires[1]), np.log((1 - fires[0]) / (1 - fires[1]))
        odds = np.log((mass[0] + 1) / (mass[1] + 1)) + votes @ (share * fired) + (1 - votes) @ (share * silent)
        new = 1 / (1 + np.exp(-odds.clip(-30, 30)))
        if np.abs(new - belief).max() < 1e-4:
            return new
        belief = new
    return belief


def choose_voters(rows: list[np.ndarray], toxic: np.ndarray, most: int) -> np.ndarray:
    """The word list, and the up to ``most`` buckets that stand out among rows marked toxic."""
    flat = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    owner = np.repeat(toxic, [len(r) for r in rows])
    bad, all_ = np.bincount(flat[owner == 1], minlength=BUCKETS), np.bincount(flat, minlength=BUCKETS)
    base = toxic.mean()
    surprise = (bad - all_ * base) / np.sqrt(all_ * base * (1 - base) + 1e-9)
    mined = [b for b in np.argsort(-surprise, kind="stable")[:most] if surprise[b] > 4 and bad[b] >= 3 and bad[b] > 0.5 * all_[b]]
    return np.unique([bucket(w) for w in INSULTS] + mined)


def train_toxicity(documents: DataFrame, labels: DataFrame, may_learn: Column, most_rows: int = 8000, most_voters: int = 200, epochs: int = 3) -> dict | None:
    """Fit voters, label model and classifier on marked texts; None if no text is marked, or all alike.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is not used). The fit
    sees a sample of about ``most_rows`` marked rows where ``may_learn`` holds,
    chosen by a hash of the doc_id. ``most_voters`` bounds the words found in
    the sample that vote beside the word list; more of them add weaker evidence. The mark itself is one more voter.
    """
    ship_package(documents.sparkSession)
    marks = labels.filter("toxic is not null").select("doc_id", "toxic")
    marked = documents.select("doc_id", "text").filter(may_learn & F.col("text").isNotNull()).join(marks, "doc_id")
    share = min(1.0, most_rows / max(1, marks.count()))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(t.as_py()) for t in batch.column("text")]
            at = pa.array([f[0].astype(np.int32) for f in found], pa.list_(pa.int32()))
            counts = pa.array([f[1].astype(np.int32) for f in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), at, counts], ["toxic", "at", "counts"])

    drawn = marked.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = drawn.withColumn("toxic", F.col("toxic").cast("int")).mapInArrow(features, "toxic int, at array<int>, counts array<int>").toPandas()
    return fit_votes(
        sample["toxic"].to_numpy(), [np.asarray(a) for a in sample["at"]], [np.asarray(c, float) for c in sample["counts"]], most_voters, epochs
    )


def fit_votes(toxic: np.ndarray, at: list[np.ndarray], counts: list[np.ndarray], most_voters: int, epochs: int, l1: float = 8.0) -> dict | None:
    """Voters, label model and classifier from rows of features and their marks."""
    if not len(toxic) or toxic.min() == toxic.max():
        return None
    voters = choose_voters(at, toxic, most_voters)
    votes = np.array([np.isin(voters, a) for a in at], float)
    belief = label_model(np.column_stack([votes, toxic]), np.where(toxic == 1, 0.9, 0.1), trust=MARKS_RIGHT)
    # Few rows are toxic, so each of those counts for more.
    model, order = FollowTheLeader(BUCKETS + 1, 2, l1=l1), np.random.default_rng(7).permutation(len(at))
    for _ in range(epochs):
        for i in order:
            target = np.array([1 - belief[i], belief[i]])
            model.learn(np.append(at[i], BUCKETS), np.append(counts[i], 1.0), target)
    weights = model.weights()
    pull = weights[:, 1] - weights[:, 0]
    used = np.flatnonzero(pull[:-1])
    return {"pull": dict(zip(used.tolist(), pull[used].tolist(), strict=True)), "lean": float(pull[-1]), "voters": len(voters)}


class _Pull(dict):
    """How far each word moves a text towards toxic; most words do not."""

    def __init__(self, pull: dict[int, float]):
        super().__init__()
        self.pull = pull

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = x = sum(self.pull.get(b, 0.0) for b in word_features(word))
        return x


def score_toxicity(documents: DataFrame, model: dict | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` for every row, from its whole text.

    Null text counts as empty. Without a model nothing is known to be toxic and
    every score is 0. Repeated rows give repeated results.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        pull = _Pull(m["pull"] if m else {})
        for batch in batches:
            odds = np.array([m["lean"] + sum(map(pull.__getitem__, set(WORD.findall(t.as_py().lower())))) if m else -np.inf for t in batch.column("text")])
            scores = softmax(np.column_stack([np.zeros(len(odds)), odds]))[:, 1] if m else np.zeros(len(odds))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(score, f"doc_id {dict(rows.dtypes)['doc_id']}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the marked documents outside the held-out fold."""
    documents = corpus_table(spark, folder, "documents")
    model = train_toxicity(documents, corpus_table(spark, folder, "labels"), ~held_out(F.col("doc_id")))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
