"""The language stage of the corpus pipeline; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corpus_pipeline import drop_foreign
from tallyspark.llm.tables import held_out


def test_texts_stay_unless_their_language_is_unknown(spark):
    rng = random.Random(4)
    stems = {"aa": ["lor", "mir", "tal"], "bb": ["kez", "poz", "wix"]}
    rows = [(i, " ".join(rng.choice(stems[lang]) + rng.choice("aeiou") for _ in range(30)), lang) for i in range(300) for lang in [("aa", "bb")[i % 2]]]
    odd = [(900, "すべての人間は生まれながらにして自由であり", None), (901, "12 !", None), (902, None, "aa")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")

    def kept(lang):
        return {r.doc_id for r in drop_foreign(spark, docs.withColumn("lang", lang), "").collect()}

    known = {i for i, _, _ in rows}
    assert kept(F.col("lang")) == known
    assert kept(F.lit(None).cast("string")) == known | {900}
    assert kept(F.when(held_out(F.col("doc_id")), F.col("lang"))) == known | {900}
