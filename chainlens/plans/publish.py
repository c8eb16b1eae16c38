"""Publish what fetchers and chain jobs produce as topic messages."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefns import as_of_ts
from ..operators.normalize import SOURCE_TOPIC
from ..session import fresh_subdir
from ..sources.tables import read_table
from ..sources.topics import encode_records, write_messages
from . import chain, fetch
from .sentiment import message_sentiment_scores

# The jobs whose records go to each topic.
PRODUCERS = [
    ("RAW_G_PRICES", fetch.fetch_quotes),
    ("RAW_G_PRICE_VOLA", fetch.fetch_exchange_prices),
    ("RAW_B_BLOCK", fetch.fetch_btc_stats),
    ("RAW_E_BLOCK", fetch.fetch_eth_blocks),
    ("RAW_E_GASSTATION", fetch.fetch_gas_quotes),
    ("RAW_E_TOKEN", fetch.fetch_token_listing),
    ("RAW_G_NODE_DISTRIBUTION", fetch.fetch_btc_node_counts),
    ("RAW_G_NODE_DISTRIBUTION", fetch.fetch_eth_node_census),
    ("RAW_G_STOCKTWITS_FETCHER", message_sentiment_scores),
    ("RAW_G_RICH_ACC", fetch.fetch_rich_list),
]


def fetched_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """``topic, value`` of every record, every error and one health message per polled response."""
    polls = read_table(spark, base_dir, "api_responses", ["source"]).filter(F.col("source").isin(*SOURCE_TOPIC))
    out = fetch.ping_messages(polls, F.col("source")).unionByName(
        fetch.error_messages(fetch.fetch_error_rows(spark, base_dir)))
    for topic, records in PRODUCERS:
        out = out.unionByName(encode_records(records(spark, base_dir), topic))
    return out


def publish_fetched_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the messages of all landed responses to a new message folder and return its content."""
    folder = fresh_subdir(spark, "messages")
    write_messages(fetched_messages(spark, base_dir), folder)
    return spark.read.parquet(folder).select("topic", "value")


# Chain jobs of one weekly run, each with the encoder of its topic.
CHAIN_KPIS = [
    (chain.eth_gini_daily, chain.gini_messages),
    (chain.btc_gini_daily, chain.gini_messages),
    (chain.richest_eth_account, chain.rich_account_messages),
]


def publish_chain_kpis(spark: SparkSession, base_dir: str, as_of: str = chain.DEFAULT_AS_OF) -> DataFrame:
    """Compute and publish the daily Ginis of both chains and the richest Ethereum account.

    Returns one row per message: ``topic, coin, date, account_address, value``.
    A job that fails gives an error message in the same folder, and the others go on.
    """
    folder = fresh_subdir(spark, "kpis")
    for job, encode in CHAIN_KPIS:
        try:
            write_messages(encode(job(spark, base_dir, as_of)), folder)
        except (PySparkException, Py4JJavaError) as error:
            failed = spark.range(1).select(F.lit(job.__name__).alias("api"), as_of_ts(as_of).alias("ts"),
                                           F.lit(str(error)).alias("message"))
            write_messages(fetch.error_messages(failed), folder)
    record = F.from_json("value", "coin string, date date, gini double, timestamp double, accountAddress string, balance double")
    sent = spark.read.parquet(folder).filter(F.col("topic") != "RAW_FETCH_ERRORS").select("topic", record.alias("r"))
    return sent.select(
        "topic", "r.coin", F.coalesce("r.date", F.to_date(F.timestamp_seconds("r.timestamp"))).alias("date"),
        F.col("r.accountAddress").alias("account_address"), F.coalesce("r.gini", "r.balance").alias("value"))
