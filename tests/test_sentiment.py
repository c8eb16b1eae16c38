import pytest
from pyspark.sql import functions as F

from chainlens.functions.text import clean_text
from chainlens.operators import sentiment as S


def _clean(spark, text):
    return spark.createDataFrame([(text,)], "t string").select(clean_text(F.col("t"))).first()[0]


def test_clean_text_examples(spark):
    # Made-up message text with a ticker, a number, a tag, a mention, a link and an e-mail-like token.
    assert _clean(spark, "$BTC.X to 20000!! :) #moon @bob https://t.co/a1 me@x.io") == "BTCX to number  moon   "
    assert _clean(spark, "up\nnow") == "upnow"
    assert _clean(spark, "a @b c") == "a  c"
    # A no-break space is whitespace, so no run starts at the '@'; it goes with the non-letter run.
    assert _clean(spark, "a\u00a0@b c") == "ab c"


def _score(spark, texts, lexicon):
    msgs = spark.createDataFrame([("BTC", i, t) for i, t in enumerate(texts)], "coin string, msg_id bigint, clean_text string")
    lex = spark.createDataFrame(lexicon, "word string, valence double")
    return [r.sentiment_score for r in S.score_sentiment(msgs, lex).orderBy("msg_id").collect()]


def test_single_word_score_and_blend(spark):
    [score] = _score(spark, ["good"], [("good", 2.0)])
    assert score == pytest.approx(0.4588, abs=1e-4)
    label = spark.range(1).select(S.label_sentiment(F.lit("Bullish")).alias("l")).first().l
    assert (label + score) / 2 == pytest.approx(0.7294, abs=1e-4)


def test_rules_change_the_score(spark):
    lex = [("good", 2.0)]
    plain, negated, boosted, caps, empty, contrast = _score(
        spark, ["good", "not good", "very good", "GOOD day", "no words here", "good but bad"], lex + [("bad", -2.0)])
    assert negated < 0 < plain < boosted
    assert caps > plain
    assert empty == 0.0
    assert contrast < 0
    assert all(-1 <= s <= 1 for s in (plain, negated, boosted, caps, empty, contrast))


def test_labels(spark):
    df = spark.createDataFrame([("Bullish",), ("bullish",), ("Bearish",), (None,)], "tag string")
    assert [r[0] for r in df.select(S.label_sentiment(F.col("tag"))).collect()] == [1, -1, -1, 0]
