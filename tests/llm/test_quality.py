"""Junk against texts that read like the trusted ones."""

import random
from collections import Counter

import pytest

from chainlens.llm import quality
from chainlens.llm.quality import gram_probabilities, judge

SCHEMA = "doc_id long, text string, lang string, keep string"


def test_keeps_good_texts_and_drops_junk(spark):
    # Made-up words; junk is the same in capitals, split by signs.
    rng = random.Random(6)
    words = ["".join(rng.choice(["the", "re", "on", "ti", "an"]) for _ in range(rng.randint(1, 3))) for _ in range(200)]
    good = [" ".join(rng.choice(words) for _ in range(80)) for _ in range(150)]
    rows = [(i, t, "en" if i % 3 else None, "clash") for i, t in enumerate(good)]
    rows += [(1000 + i, t.upper().replace(" ", "!! "), "en", None) for i, t in enumerate(good[:20])]
    rows += [(2000, None, "en", None), (2001, "", None, None), (2002, good[0] * 900, "xx", None)]
    trusted = spark.createDataFrame([(i,) for i in range(0, 150, 2)] + [(None,)], "doc_id long")
    found = {r.doc_id: r for r in judge(spark.createDataFrame(rows, SCHEMA), trusted).collect()}
    assert len(found) == len(rows)
    assert {i for i, r in found.items() if not r.keep} == {*range(1000, 1020), 2000, 2001}


def test_probabilities_of_a_context_add_up(spark):
    text = b"\0\0abracadabra abacus"
    counts = Counter(int.from_bytes(text[i:i + 3]) for i in range(len(text) - 2))
    context = int.from_bytes(b"ab") << 8
    grams = [(g, counts[g]) for g in {*counts, *(context + b for b in range(256))}]
    found = gram_probabilities(spark.createDataFrame(grams, "gram long, count long"), 3).collect()
    assert sum(r.p for r in found if r.gram >> 8 == context >> 8) == pytest.approx(1)


def test_shards_of_the_model_add_up(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"made up text {i} " * 9, "en", None) for i in range(40)] + [(3, "made up text 3 " * 9, "en", None)], SCHEMA)
    trusted = spark.createDataFrame([(i,) for i in range(0, 40, 2)], "doc_id long")
    whole = {r.doc_id: r.perplexity for r in judge(docs, trusted).collect()}
    monkeypatch.setattr(quality, "SHARD_GRAMS", 50)
    assert {r.doc_id: r.perplexity for r in judge(docs, trusted).collect()} == pytest.approx(whole)


def test_no_trusted_text_and_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long")
    assert [r.keep for r in judge(spark.createDataFrame([(1, "text", None, None)], SCHEMA), none).collect()] == [True]
    assert judge(spark.createDataFrame([], SCHEMA), none).count() == 0
