"""Age-based downsampling of time-series tables.

A row is old when ``as_of - ts`` (whole seconds) exceeds the delay.  Old rows
are grouped by ``ceil(age / interval)`` and the table's series keys; buckets
count back from ``as_of``, so they move with the run time and are not epoch
aligned.  Each group becomes one row stamped with its earliest time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefns import age_seconds


@dataclass(frozen=True)
class CompactionRule:
    """How one table is downsampled: its topic, series keys and per-column aggregates."""

    table: str
    topic: str
    keys: list[str]
    columns: list[str]
    aggregates: dict[str, object] = field(default_factory=dict)

    def aggregate_columns(self) -> list[Column]:
        out = []
        for col in self.columns:
            if col == "ts" or col in self.keys:
                continue
            make = self.aggregates.get(col, "avg")
            out.append(_agg(make, col).alias(col))
        return out


def _agg(kind, col: str) -> Column:
    c = F.col(col)
    if kind == "avg":
        return F.avg(c)
    if kind == "max":
        return F.max(c)
    if kind == "min":
        return F.min(c)
    if kind == "ceil_avg":
        return F.ceil(F.avg(c)).cast("bigint")
    if kind == "floor_avg":
        return F.floor(F.avg(c)).cast("bigint")
    if kind == "null":
        return F.lit(None).cast("bigint")
    raise ValueError(kind)


RULES = {
    "exchange_prices": CompactionRule(
        "exchange_prices", "RAW_G_PRICE_VOLA", ["coin", "stock_market"],
        ["ts", "coin", "stock_market", "price"]),
    "prices": CompactionRule(
        "prices", "RAW_G_PRICES", ["coin"],
        ["ts", "coin", "price", "market_cap", "volume_24h", "change_24h"], {"market_cap": "max"}),
    "eth_blocks": CompactionRule(
        "eth_blocks", "RAW_E_BLOCK", [],
        ["ts", "identifier", "size", "difficulty", "gas_limit", "gas_used", "no_of_transactions"],
        {"identifier": "min", "size": "floor_avg", "no_of_transactions": "ceil_avg"}),
    "btc_stats": CompactionRule(
        "btc_stats", "RAW_B_BLOCK", [],
        ["ts", "block_time", "next_retarget", "difficulty", "estimated_sent", "miners_revenue", "block_size"],
        {"block_size": "null"}),
    "node_countries": CompactionRule(
        "node_countries", "RAW_G_NODE_DISTRIBUTION", ["country", "coin"],
        ["ts", "country", "coin", "nodes"], {"nodes": "ceil_avg"}),
    # A stored market cap or supply of 0 stands for a missing value, so the largest is kept.
    "token_metrics": CompactionRule(
        "token_metrics", "RAW_E_TOKEN", ["token"],
        ["ts", "token", "holders_count", "issuances_count", "txs_count", "market_cap_usd", "available_supply",
         "rate", "volume_24h"],
        {"holders_count": "ceil_avg", "issuances_count": "ceil_avg", "txs_count": "ceil_avg",
         "market_cap_usd": "max", "available_supply": "max"}),
}

# Tables of the daily maintenance job.
DAILY_TABLES = ["exchange_prices", "prices", "eth_blocks", "btc_stats", "node_countries"]


def compaction_params(topic_settings: DataFrame, app_settings: DataFrame, topic: str,
                      delay_setting: str = "aggregation_delay") -> DataFrame:
    """One row (delay, interval) in seconds for a topic; a missing value stops the job."""
    interval = (topic_settings.filter(F.col("topic") == topic)
                .agg(F.max("aggregation_interval").alias("interval")))
    delay = (app_settings.filter(F.col("name") == delay_setting)
             .agg(F.max(F.col("value").try_cast("bigint")).alias("delay")))
    params = delay.crossJoin(interval)
    return params.select(
        F.when(F.col("delay").isNull(), F.raise_error(F.lit(f"setting {delay_setting} missing")))
        .otherwise(F.col("delay")).alias("_delay"),
        F.when(F.col("interval").isNull() | (F.col("interval") <= 0),
               F.raise_error(F.lit(f"aggregation interval of {topic} missing")))
        .otherwise(F.col("interval")).alias("_interval"))


def split_by_age(df: DataFrame, params: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """(recent rows, old rows with their bucket number) at one cutoff.

    ``params`` is a single row, broadcast to every task.
    """
    aged = df.crossJoin(F.broadcast(params)).withColumn("_age", age_seconds(F.col("ts"), as_of))
    recent = aged.filter(F.col("_age") <= F.col("_delay")).select(*df.columns)
    old = aged.filter(F.col("_age") > F.col("_delay")).withColumn(
        "_bucket", F.ceil(F.col("_age") / F.col("_interval")).cast("bigint"))
    return recent, old.select(*df.columns, "_bucket")


def bucket_rows(old: DataFrame, rule: CompactionRule) -> DataFrame:
    """One row per bucket and series key, stamped with the bucket's earliest time."""
    grouped = old.groupBy("_bucket", *rule.keys).agg(F.min("ts").alias("ts"), *rule.aggregate_columns())
    return grouped.select(*rule.columns)


def compact(df: DataFrame, rule: CompactionRule, params: DataFrame, as_of: str) -> DataFrame:
    """The whole table after one run: recent rows unchanged, old rows as bucket rows."""
    recent, old = split_by_age(df.select(*rule.columns), params, as_of)
    return recent.unionByName(bucket_rows(old, rule))
