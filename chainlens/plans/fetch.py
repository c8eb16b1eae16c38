"""Fetcher jobs: landed API responses to KPI records, error rows and topic messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import normalize as N
from ..sources.tables import read_table
from ..sources.topics import encode_records, encode_topic, epoch_seconds


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_responses", ["source", "fetched_at", "body"])


def fetch_quotes(spark, base_dir):
    return N.quotes(_raw(spark, base_dir), read_table(spark, base_dir, "asset_enum"))[0]


def fetch_exchange_prices(spark, base_dir):
    return N.exchange_prices(_raw(spark, base_dir), read_table(spark, base_dir, "market_enum"))[0]


def fetch_btc_stats(spark, base_dir):
    return N.btc_stats(_raw(spark, base_dir))[0]


def fetch_eth_blocks(spark, base_dir):
    return N.eth_blocks(_raw(spark, base_dir))[0]


def fetch_gas_quotes(spark, base_dir):
    return N.gas_quotes(_raw(spark, base_dir))[0]


def fetch_token_listing(spark, base_dir):
    return N.token_listing(_raw(spark, base_dir))[0]


def fetch_btc_node_counts(spark, base_dir):
    return N.btc_node_counts(_raw(spark, base_dir))[0]


def fetch_eth_node_census(spark, base_dir):
    return N.eth_node_census(_raw(spark, base_dir))[0]


def fetch_messages(spark, base_dir):
    return N.messages(_raw(spark, base_dir))[0]


def fetch_rich_list(spark, base_dir):
    return N.rich_list(_raw(spark, base_dir))[0]


def fetch_error_rows(spark, base_dir):
    return N.fetch_errors(_raw(spark, base_dir), read_table(spark, base_dir, "asset_enum"),
                          read_table(spark, base_dir, "market_enum"))


def encode_topic_messages(spark, base_dir):
    """Normalised quote records as RAW_G_PRICES messages."""
    return encode_records(fetch_quotes(spark, base_dir), "RAW_G_PRICES")


# Error types carried by fetch-error messages.
FETCH_ERROR = 1
PARSE_ERROR = 2


def error_messages(errors: DataFrame, error_type: int = FETCH_ERROR, keep: Sequence[Column] = ()) -> DataFrame:
    """Error rows (api, ts, message) as RAW_FETCH_ERRORS messages."""
    return encode_topic(errors, "RAW_FETCH_ERRORS", {
        "topic": F.col("api"), "timestamp": epoch_seconds(F.col("ts")), "error": F.col("message"),
        "type": F.lit(error_type)}, keep)


def ping_messages(polls: DataFrame, producer: Column, keep: Sequence[Column] = ()) -> DataFrame:
    """One RAW_HEALTH_CHECKS message per poll: the producer's name as a JSON string."""
    listed = F.to_json(F.array(producer))
    return polls.select(F.lit("RAW_HEALTH_CHECKS").alias("topic"),
                        listed.substr(F.lit(2), F.length(listed) - 2).alias("value"), *keep)


def heartbeat_messages(raw: DataFrame, source: str, producer: str) -> DataFrame:
    """Health messages of one source's polls."""
    return ping_messages(raw.filter(F.col("source") == source), F.lit(producer))


# Reference SQL (DuckDB) of fetchers over the landed responses.
def _num_sql(path: str, cast: str = "DOUBLE") -> str:
    return (f"CASE WHEN json_type(body, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN json_extract(body, '{path}')::{cast} END")


_POLLS = """
    WITH polls AS (SELECT * FROM api_responses WHERE source = '{source}' AND json_valid(body)
                   AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.{key}') <> 'NULL', false))"""

FETCH_GAS_QUOTES_SQL = _POLLS.format(source="gas_station", key="blockNum") + f""",
    rows AS (SELECT fetched_at, {_num_sql('$.safeLow')} AS safe_gas_price, {_num_sql('$.blockNum', 'BIGINT')} AS block_number,
                    {_num_sql('$.block_time')} AS block_time FROM polls),
    ordered AS (SELECT *, row_number() OVER (ORDER BY fetched_at) AS n,
                       lag(block_number) OVER (ORDER BY fetched_at) AS prev FROM rows)
SELECT safe_gas_price, block_number, block_time FROM ordered
WHERE n = 1 OR block_number IS DISTINCT FROM prev"""

FETCH_ETH_BLOCKS_SQL = _POLLS.format(source="eth_block", key="number") + f""",
    rows AS (SELECT fetched_at AS ts, {_num_sql('$.number', 'BIGINT')} AS identifier, {_num_sql('$.size', 'BIGINT')} AS size,
                    {_num_sql('$.difficulty')} AS difficulty, {_num_sql('$.gasLimit')} AS gas_limit,
                    {_num_sql('$.gasUsed')} AS gas_used,
                    CASE WHEN json_type(body, '$.transactions') = 'ARRAY'
                         THEN CAST(json_array_length(body, '$.transactions') AS BIGINT) END AS no_of_transactions
             FROM polls),
    ordered AS (SELECT *, row_number() OVER (ORDER BY ts) AS n, lag(identifier) OVER (ORDER BY ts) AS prev FROM rows)
SELECT ts, identifier, size, difficulty, gas_limit, gas_used, no_of_transactions FROM ordered
WHERE n = 1 OR identifier IS DISTINCT FROM prev"""

FETCH_BTC_STATS_SQL = f"""
SELECT make_timestamp(CAST(floor(json_extract(body, '$.timestamp')::DOUBLE) * 1000 AS BIGINT)) AS ts,
       {_num_sql('$.minutes_between_blocks')} AS block_time, {_num_sql('$.nextretarget')} AS next_retarget,
       {_num_sql('$.difficulty')} AS difficulty, {_num_sql('$.estimated_btc_sent')} AS estimated_sent,
       {_num_sql('$.miners_revenue_btc')} AS miners_revenue, {_num_sql('$.blocks_size', 'BIGINT')} AS block_size
FROM api_responses WHERE source = 'btc_stats' AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')"""

FETCH_QUOTES_SQL = """
SELECT r.fetched_at AS ts, a.short_name AS coin,
       json_extract(r.body, '$.data."' || a.asset_id || '".quote.USD.price')::DOUBLE AS price,
       json_extract(r.body, '$.data."' || a.asset_id || '".quote.USD.market_cap')::DOUBLE AS market_cap,
       json_extract(r.body, '$.data."' || a.asset_id || '".quote.USD.volume_24h')::DOUBLE AS volume_24h,
       json_extract(r.body, '$.data."' || a.asset_id || '".quote.USD.percent_change_24h')::DOUBLE / 100 AS change_24h
FROM api_responses r CROSS JOIN asset_enum a
WHERE r.source = 'quotes' AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
  AND json_type(r.body, '$.data') = 'OBJECT'
  AND json_type(r.body, '$.data."' || a.asset_id || '"') IS NOT NULL"""

FETCH_EXCHANGE_PRICES_SQL = """
WITH pairs AS (
    SELECT r.fetched_at, c.coin, m.short_name,
           '$.result."market:' || m.long_name || ':' || lower(c.coin) || m.quote_currency || '"' AS path, r.body
    FROM api_responses r CROSS JOIN market_enum m CROSS JOIN (VALUES ('BTC'), ('ETH')) c(coin)
    WHERE r.source = 'exchange_markets' AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
      AND json_type(r.body, '$.result') = 'OBJECT')
SELECT fetched_at AS ts, coin, short_name AS stock_market, json_extract(body, path)::DOUBLE AS price
FROM pairs WHERE json_type(body, path) IN ('UBIGINT', 'BIGINT', 'DOUBLE')"""


def _sql_text(pattern: str) -> str:
    return pattern.replace("'", "''")


FETCH_RICH_LIST_SQL = f"""
WITH pages AS (
    SELECT fetched_at, source, regexp_extract(body, '{_sql_text(N.RICH_ROW)}', 1) AS row_html
    FROM api_responses WHERE source IN ('rich_list:BTC', 'rich_list:ETH'))
SELECT fetched_at AS ts, regexp_extract(source, '^rich_list:(\\w+)$', 1) AS coin,
       regexp_replace(regexp_extract(row_html, '{_sql_text(N.RICH_LINK)}', 1), '<[^>]*>', '', 'g') AS account_address,
       TRY_CAST(regexp_extract(row_html, '{_sql_text(N.RICH_VALUE)}', 1) AS DOUBLE) AS balance
FROM pages WHERE length(row_html) > 0"""
