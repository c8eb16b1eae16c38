"""Language of held-out texts, and texts without letters."""

import random

import pytest
from pyspark.sql import functions as F

from chainlens.llm.language import identify, learn_profiles

SCHEMA = "doc_id long, text string, lang string, score string"
#: Made-up languages: syllables to build words from.
SYLLABLES = {"aa": "ka to mi re su".split(), "bb": "ül ech ßen ung ier".split(), "cc": "да не по ро ви".split()}


def texts(lang, n, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4)))
    return [" ".join(word() for _ in range(rng.randint(5, 40))) for _ in range(n)]


def test_held_out_accuracy_and_odd_rows(spark):
    learn = [(0, t, lang, None) for lang in SYLLABLES for t in texts(lang, 40, 1)]
    learn += [(0, None, "aa", None), (0, "words without language", None, None), (0, "123", "dd", None)]
    profiles = learn_profiles(spark.createDataFrame(learn, SCHEMA))
    assert sorted(profiles) == sorted(SYLLABLES)
    asked = [(i, t, lang, "clash") for i, (lang, t) in enumerate(
        (lang, t) for lang in SYLLABLES for t in texts(lang, 50, 2))]
    asked += [(900, None, "und", None), (901, "", "und", None), (902, "12 % \n", "und", None), (903, "KATO " * 60_000, "aa", None)]
    found = (spark.createDataFrame(asked, SCHEMA).withColumn("found", identify(F.col("text"), profiles))
             .select("lang", "found.*").toDF("lang", "guess", "score").collect())
    assert [r.guess for r in found] == [r.lang for r in found]
    assert all(0 <= r.score <= 1 for r in found)


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert learn_profiles(empty) == {}
    found = spark.createDataFrame([(1, "text", None, None)], SCHEMA).select(identify(F.col("text"), {}).alias("f")).first()
    assert found.f.lang == "und" and found.f.score == pytest.approx(0)
