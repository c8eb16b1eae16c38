"""The message fetcher job: message responses to stored sentiment rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_text
from ..operators import sentiment as S
from ..sources.tables import read_table
from .fetch import fetch_messages


def clean_message_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch_messages(spark, base_dir).select("coin", "msg_id", clean_text(F.col("body")).alias("clean_text"))


def label_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch_messages(spark, base_dir).select("coin", "msg_id", S.label_sentiment(F.col("tag")).alias("sentiment"))


def score_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.score_sentiment(clean_message_text(spark, base_dir), read_table(spark, base_dir, "lexicon"))


def message_sentiment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment rows (stamped with the message's creation time) with label, score and blend."""
    rows = S.sentiment_rows(fetch_messages(spark, base_dir), read_table(spark, base_dir, "lexicon"))
    return rows.select("ts", "msg_id", "coin", "sentiment", "sentiment_score", "weighted_score")
