"""Clean a document table for training, stage by stage, and encode what is left.

Each stage takes the documents its predecessor kept, and the folder of the
other tables. Its result is written and read again, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.languages import predict_languages, train_languages
from tallyspark.llm.leaks import find_leaks
from tallyspark.llm.ngram_join import near_duplicates
from tallyspark.llm.piece_codec import encode_texts
from tallyspark.llm.tables import corpus_table, cut, held_out
from tallyspark.llm.toxicity import score_toxicity, train_toxicity
from tallyspark.session import remove_folder, shared_dir, ship_package


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = train_toxicity(docs, corpus_table(spark, folder, "labels"), ~held_out(F.col("doc_id")))
    rejected = score_toxicity(docs, model).filter("score >= 0.5").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_foreign(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus knows; texts without any letter are in none.

    A score nearer to chance than to certainty means that no known language is
    likely. The limit is lower where more than one in 10,000 documents of the
    held-out fold would fall below it though their language was told rightly.
    Where no language can be learned or checked, every text with letters stays.
    """
    ship_package(spark)
    docs = docs.filter(F.col("text").rlike(r"\p{L}"))
    model = train_languages(docs, ~held_out(F.col("doc_id")))
    if model is None:
        return docs
    found = cut(predict_languages(docs, model))
    clean = docs.filter(held_out(F.col("doc_id"))).select("doc_id", F.col("lang").alias("lang_pred"))
    lowest = found.join(clean, ["doc_id", "lang_pred"]).agg(F.percentile_approx("score", 0.0001, 100_000)).first()[0]
    halfway = (1 + 1 / len(model["names"])) / 2
    rejected = found.filter(F.col("score") < min(halfway, lowest or 0.0)).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    copies = near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str, least_words: int = 8) -> DataFrame:
    """Documents without a passage of any benchmark item of ``least_words`` or more.

    Shorter items are common phrases, which clean documents have too; 1 counts every item.
    """
    leaks = find_leaks(docs, corpus_table(spark, folder, "benchmark")).filter(F.col("n_words") >= least_words).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as pieces, ready for training."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_foreign),
    ("near duplicates", drop_copies),
    ("benchmark leaks", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of the folder; returns the encoded documents.

    A stage's output goes once the next stage is written, so one copy of the corpus stays.
    """
    docs, target = corpus_table(spark, folder, "documents"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{n}")
        docs = spark.read.parquet(f"{target}/{n}")
        if n:
            remove_folder(spark, f"{target}/{n - 1}")
    return docs
