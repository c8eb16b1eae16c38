"""Topic records to stored warehouse rows, with the write rule of each table.

Every function takes the raw envelopes, one per (topic, partition, offset)
(see ``operators.topics.read_raw_topics``), decodes its own topic and returns
the rows the table keeps plus error rows for rejected ones.
"""

from __future__ import annotations

from typing import Callable, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import text_number
from ..schemas import ERROR_TOPIC, HEALTH_TOPIC, TABLE_COLUMNS
from ..session import shared_dir
from . import claims, keyed
from .keyed import Ingested, error_rows
from .topics import decode_topic, records

ORDER_COLS = ["topic", "partition", "offset", "arrival"]


def _cols(table: str) -> list[str]:
    return TABLE_COLUMNS[table]


def _price_rows(raw):
    return records(raw, "RAW_G_PRICES")


def _exchange_price_rows(raw):
    return records(raw, "RAW_G_PRICE_VOLA")


def _btc_stat_rows(raw):
    return records(raw, "RAW_B_BLOCK")


def _gas_rows(raw):
    return records(raw, "RAW_E_GASSTATION")


def _token_metric_rows(raw):
    return records(raw, "RAW_E_TOKEN").fillna(0.0, subset=["market_cap_usd", "available_supply"])


def node_country_rows(raw: DataFrame) -> DataFrame:
    """One row per entry of each node distribution message's country map."""
    rows = records(raw, "RAW_G_NODE_DISTRIBUTION")
    exploded = rows.select(*ORDER_COLS, "ts", "coin", F.explode("countries").alias("country", "nodes_text"))
    return exploded.withColumn(
        "nodes", text_number(F.col("nodes_text")).try_cast("bigint")).drop("nodes_text")


def _node_total_rows(raw):
    """Totals from node distribution messages and from the node total topic, one key space."""
    dist = records(raw, "RAW_G_NODE_DISTRIBUTION").select(
        *ORDER_COLS, "ts", "coin", F.col("node_count").alias("num_of_nodes"))
    per_time = records(raw, "RAW_G_N_PER_TIME").select(*ORDER_COLS, "ts", "coin", "num_of_nodes")
    return dist.unionByName(per_time)


def _sentiment_rows(raw):
    return records(raw, "RAW_G_STOCKTWITS_FETCHER").withColumn(
        "sentiment", F.col("sentiment").try_cast("int"))


def _gini_all_rows(raw):
    return records(raw, "RAW_G_GINI").withColumn("date", F.try_to_date(F.col("date_text"), "yyyy-MM-dd"))


def _gini_rows(raw):
    return _gini_all_rows(raw).filter(F.col("date").isNotNull())


def _gini_bad_dates(raw):
    return _gini_all_rows(raw).filter(F.col("date").isNull())


def _rich_account_rows(raw):
    return records(raw, "RAW_G_RICH_ACC")


def _special_event_rows(raw):
    return records(raw, "RAW_B_SPECIAL_EVT")


def _recommendation_rows(raw):
    return records(raw, "RAW_G_RECOMM")


def _fetch_error_rows(raw):
    return records(raw, ERROR_TOPIC)


class Rule(NamedTuple):
    """A first-wins table: its candidate rows, key, silence on conflicts, rows rejected up front."""

    candidates: Callable[[DataFrame], DataFrame]
    keys: list[str]
    silent: bool = False
    pre_rejects: Callable[[DataFrame], DataFrame] | None = None
    pre_reject_reason: str = ""


FIRST_WINS: dict[str, Rule] = {
    "prices": Rule(_price_rows, ["ts", "coin"]),
    "exchange_prices": Rule(_exchange_price_rows, ["ts", "coin", "stock_market"]),
    "btc_stats": Rule(_btc_stat_rows, ["ts"]),
    "gas_quotes": Rule(_gas_rows, ["block_number"], silent=True),
    "token_metrics": Rule(_token_metric_rows, ["ts", "token"]),
    "node_countries": Rule(node_country_rows, ["ts", "country", "coin"]),
    "node_totals": Rule(_node_total_rows, ["ts", "coin"]),
    "sentiment": Rule(_sentiment_rows, ["msg_id", "coin"]),
    "gini": Rule(_gini_rows, ["date", "coin"], pre_rejects=_gini_bad_dates,
                 pre_reject_reason="unreadable date for gini"),
    "richest_accounts": Rule(_rich_account_rows, ["ts", "coin"]),
    "special_events": Rule(_special_event_rows, ["ts"]),
    "recommendations": Rule(_recommendation_rows, ["ts"]),
    "errors": Rule(_fetch_error_rows, ["api", "ts"]),
}


def first_wins_table(raw: DataFrame, table: str) -> Ingested:
    rule = FIRST_WINS[table]
    result = keyed.first_wins(rule.candidates(raw), rule.keys, table, _cols(table),
                              log_conflicts=not rule.silent)
    if rule.pre_rejects is not None:
        early = error_rows(rule.pre_rejects(raw), rule.pre_reject_reason)
        result = Ingested(result.accepted, early.unionByName(result.rejected))
    return result


def eth_block_rows(raw: DataFrame) -> DataFrame:
    return records(raw, "RAW_E_BLOCK")


def ingest_eth_blocks(raw: DataFrame) -> Ingested:
    """Blocks keyed by number: a repeated block replaces the stored one."""
    return keyed.last_wins(eth_block_rows(raw), ["identifier"], "eth_blocks", _cols("eth_blocks"))


def token_rows(raw: DataFrame) -> DataFrame:
    return records(raw, "RAW_E_TOKEN")


def ingest_token_dimension(raw: DataFrame) -> DataFrame:
    """Each new symbol once, with the address and name of its first message."""
    rows = (token_rows(raw).filter(F.col("token").isNotNull())
            .select(F.col("token").alias("symbol"), "address", "name", *ORDER_COLS))
    return keyed.pick_per_key(rows, ["symbol"]).select(*_cols("tokens"))


def ingest_heartbeats(raw: DataFrame) -> DataFrame:
    """Latest arrival per producer name (the decoded JSON string)."""
    pings = (decode_topic(raw, HEALTH_TOPIC).filter(F.col("valid"))
             .select(F.try_variant_get(F.col("v"), "$", "string").alias("api"), "arrival"))
    return pings.groupBy("api").agg(F.max("arrival").alias("last_ping"))


def _writer(table: str):
    return lambda raw: first_wins_table(raw, table)


# Table writers whose rejected rows feed the dead-letter log.
KEYED_WRITERS = {table: _writer(table) for table in FIRST_WINS}
KEYED_WRITERS["eth_blocks"] = ingest_eth_blocks


def dead_letters(raw: DataFrame) -> DataFrame:
    """Error rows for every routed message, or row of one, that no table stored.

    The log is read once; its claims, which are small, are kept in the shared
    folder while they are compared.
    """
    shared_dir(raw.sparkSession)
    return claims.error_rows(claims.rejected(claims.claims(raw).checkpoint()))
