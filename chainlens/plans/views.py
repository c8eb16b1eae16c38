"""Dashboard, cube and monitoring views over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..operators import market as M
from ..operators import monitoring as Mon
from ..operators import series as S
from ..operators.claims import KEYS, claims
from ..session import fresh_subdir
from ..sources.tables import read_table
from ..sources.warehouse import read_current, write_version
from .ingest import feed, stored


def price_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.price_spread(stored(spark, base_dir, "exchange_prices"))


def daily_avg_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.daily_avg_price(stored(spark, base_dir, "prices"))


def price_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.price_cube(stored(spark, base_dir, "prices"))


def eth_block_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.eth_block_cube(stored(spark, base_dir, "eth_blocks"))


def btc_block_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.btc_block_cube(stored(spark, base_dir, "btc_stats"))


def blocks_with_gas(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.blocks_with_gas(stored(spark, base_dir, "eth_blocks"), stored(spark, base_dir, "gas_quotes"))


def node_geo(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.node_geo(stored(spark, base_dir, "node_countries"),
                      read_table(spark, base_dir, "country_codes"))


def expand_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.expand_dimensions(stored(spark, base_dir, "exchange_prices"),
                               read_table(spark, base_dir, "asset_enum"),
                               read_table(spark, base_dir, "market_enum"))


def latest_rows_per_coin(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.latest_rows(stored(spark, base_dir, "prices"), mode="per_key")


def latest_rows_any_coin(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.latest_rows(stored(spark, base_dir, "prices"), mode="any_key")


# Label of each KPI table in the arrival report, with its time column.
ARRIVAL_TABLES = [
    ("RAW_B_BLOCK", "btc_stats", "ts"),
    ("RAW_E_BLOCK", "eth_blocks", "ts"),
    ("RAW_E_TOKEN", "token_metrics", "ts"),
    ("RAW_G_GINI", "gini", "date"),
    ("RAW_G_NEWS", "sentiment", "ts"),
    ("RAW_G_NODE_DISTRIBUTION", "node_countries", "ts"),
    ("RAW_G_N_PER_TIME", "node_totals", "ts"),
    ("RAW_G_PRICES", "prices", "ts"),
    ("RAW_G_PRICE_VOLA", "exchange_prices", "ts"),
    ("RAW_G_RICH_ACC", "richest_accounts", "ts"),
]


def stored_range(spark: SparkSession, base_dir: str, table: str = "eth_blocks",
                 start: str | None = "2024-04-01 00:00:00", end: str | None = "2024-04-08 00:00:00") -> DataFrame:
    """Stored rows from ``start`` up to but not including ``end``, written as a table and read by date."""
    warehouse = fresh_subdir(spark, "warehouse")
    write_version(stored(spark, base_dir, table), warehouse, table)
    return read_current(spark, warehouse, table, start, end)


def price_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each daily KPI of a coin moves with the coin's price."""
    raw = feed(spark, base_dir)
    tables = {name: stored(spark, base_dir, name, raw)
              for name in ("sentiment", "node_totals", "gini", "btc_stats", "eth_blocks", "gas_quotes")}
    tables["blocks_with_gas"] = M.blocks_with_gas(tables["eth_blocks"], tables["gas_quotes"])
    return M.price_regression(M.daily_avg_price(stored(spark, base_dir, "prices", raw)), tables)


def sentiment_price_reaction(spark: SparkSession, base_dir: str, horizon: int = 86400) -> DataFrame:
    """How the price changed in the ``horizon`` seconds after each message, per coin and author label."""
    return S.price_reaction(stored(spark, base_dir, "sentiment"), stored(spark, base_dir, "prices"), horizon)


def kpi_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI values that leave the notification thresholds of their topic."""
    return S.alerts({topic: stored(spark, base_dir, table) for topic, (table, _) in S.WATCHED.items()},
                    read_table(spark, base_dir, "topic_settings"))


def topic_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, replays, lost offsets, unreadable and late messages per topic and day."""
    return Mon.delivery_report(read_table(spark, base_dir, "feed_messages"),
                               read_table(spark, base_dir, "topic_settings"))


def last_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest stored time of each KPI table.

    Where the time is part of the key, every valid claim is stored with its
    own time, and one pass over the log gives all of them.
    """
    timed = [(label, table) for label, table, col in ARRIVAL_TABLES if KEYS[table][0] == col]
    others = {label: (stored(spark, base_dir, table), col) for label, table, col in ARRIVAL_TABLES if KEYS[table][0] != col}
    return Mon.last_claims(claims(feed(spark, base_dir)), timed).unionByName(Mon.last_arrivals(others))


def data_freshness(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return Mon.data_freshness(last_arrivals(spark, base_dir),
                              read_table(spark, base_dir, "topic_settings"), as_of)


def health_status(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return Mon.health_status(stored(spark, base_dir, "heartbeats"),
                             read_table(spark, base_dir, "app_settings"), as_of)


def topics_needing_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return Mon.topics_needing_rollup(read_table(spark, base_dir, "topic_settings"))


# Reference SQL (DuckDB) of the configuration views.
TOPICS_NEEDING_ROLLUP_SQL = """
SELECT topic, aggregation_interval, fetch_interval FROM topic_settings
WHERE aggregation_interval <> fetch_interval"""


# Lookup and settings tables served as they are.
LOOKUP_TABLES = ["country_codes", "topic_settings", "app_settings", "asset_enum", "market_enum"]


def register_serving_views(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Register stored facts, dimensions, settings and the error log as temp views.

    Callers read them with ``spark.sql`` or ``spark.table`` and filter, sort
    and limit as they need; nothing is materialised.
    """
    from ..operators import ingest as I

    raw = feed(spark, base_dir)
    views = {table: stored(spark, base_dir, table, raw) for table in
             ["prices", "exchange_prices", "eth_blocks", "btc_stats", "gas_quotes", "token_metrics",
              "tokens", "node_countries", "node_totals", "sentiment", "gini", "richest_accounts",
              "special_events", "recommendations", "heartbeats"]}
    views["errors"] = stored(spark, base_dir, "errors", raw).unionByName(I.dead_letters(raw))
    for name in LOOKUP_TABLES:
        views[name] = read_table(spark, base_dir, name)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def serving_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registered views with their row counts, read through the catalog."""
    views = register_serving_views(spark, base_dir)
    out = None
    for name in views:
        row = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def _stored_sql(topic: str, fields: list[tuple[str, str, str]], keys: list[str], last: bool = False,
                timed: bool = True) -> str:
    """Reference SQL of a first-wins fact table from the topic log (DuckDB JSON functions)."""
    number = "('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')"
    kinds = {"number": number, "text": "('VARCHAR', 'NULL')", "whole": "('UBIGINT', 'BIGINT', 'NULL')"}
    casts = {"number": "DOUBLE", "whole": "BIGINT"}
    checks = " AND ".join(
        f"coalesce(json_type(j, '$.{f}') IN {kinds[k]}, true)"
        for f, _, k in fields + ([("timestamp", "", "number")] if timed else []))
    cols = ", ".join(
        (f"json_extract(j, '$.{f}')::{casts[k]} AS {c}" if k in casts else f"json_extract_string(j, '$.{f}') AS {c}")
        for f, c, k in fields)
    key_list = ", ".join(keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    order = "arrival DESC, p DESC, o DESC" if last else "arrival, p, o"
    return f"""
    WITH raw AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM feed_messages
                 WHERE topic = '{topic}'),
    parsed AS (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM raw),
    checked AS (SELECT * FROM parsed WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND {checks}),
    rows AS (SELECT coalesce(to_timestamp(floor(json_extract(j, '$.timestamp')::DOUBLE)),
                             date_trunc('second', "timestamp")) AS ts, {cols},
                    "timestamp" AS arrival, "partition" AS p, "offset" AS o FROM checked),
    stored AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key_list} ORDER BY {order}) AS rn
                              FROM rows WHERE {not_null}) WHERE rn = 1)"""


_PRICES = _stored_sql("RAW_G_PRICES", [("coin", "coin", "text"), ("price", "price", "number"),
                                       ("marketCap", "market_cap", "number"), ("volume24h", "volume_24h", "number"),
                                       ("change24h", "change_24h", "number")], ["ts", "coin"])

_EXCHANGE_PRICES = _stored_sql("RAW_G_PRICE_VOLA", [("coin", "coin", "text"), ("stockMarket", "stock_market", "text"),
                                                     ("price", "price", "number")], ["ts", "coin", "stock_market"])

INGEST_PRICES_SQL = _PRICES + "\nSELECT ts, coin, price, market_cap, volume_24h, change_24h FROM stored"

INGEST_EXCHANGE_PRICES_SQL = _EXCHANGE_PRICES + "\nSELECT ts, coin, stock_market, price FROM stored"

PRICE_SPREAD_SQL = _EXCHANGE_PRICES + """
SELECT ts, coin, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM stored GROUP BY ts, coin"""

DAILY_AVG_PRICE_SQL = _PRICES + """
SELECT coin, CAST(ts AS DATE) AS date, avg(price) AS avg_price FROM stored
WHERE coin IN ('BTC', 'ETH') GROUP BY 1, 2"""

PRICE_CUBE_SQL = _PRICES + """
SELECT coin, CAST(ts AS DATE) AS date, avg(price) AS price, avg(market_cap) AS market_cap,
       avg(volume_24h) AS volume_24h, avg(change_24h) AS change_24h, count(*) AS row_count
FROM stored GROUP BY 1, 2"""

LATEST_ROWS_PER_COIN_SQL = _PRICES + """
SELECT ts, coin, price, market_cap, volume_24h, change_24h FROM stored s
WHERE ts = (SELECT max(ts) FROM stored t WHERE t.coin = s.coin)"""

LATEST_ROWS_ANY_COIN_SQL = _PRICES + """
SELECT ts, coin, price, market_cap, volume_24h, change_24h FROM stored
WHERE ts IN (SELECT max(ts) FROM stored GROUP BY coin)"""

EXPAND_DIMENSIONS_SQL = _EXCHANGE_PRICES + """
SELECT s.ts, s.coin, s.stock_market, s.price, a.long_name AS coin_name, a.description AS coin_description,
       m.long_name AS market_name, m.url AS market_url
FROM stored s LEFT JOIN asset_enum a ON a.short_name = s.coin LEFT JOIN market_enum m ON m.short_name = s.stock_market"""


_BTC_STATS = _stored_sql("RAW_B_BLOCK", [
    ("blockTime", "block_time", "number"), ("nextRetarget", "next_retarget", "number"),
    ("difficulty", "difficulty", "number"), ("estimatedSent", "estimated_sent", "number"),
    ("minersRevenue", "miners_revenue", "number"), ("blockSize", "block_size", "whole")], ["ts"])

INGEST_BTC_STATS_SQL = _BTC_STATS + """
SELECT ts, block_time, next_retarget, difficulty, estimated_sent, miners_revenue, block_size FROM stored"""

INGEST_RICH_ACCOUNTS_SQL = _stored_sql("RAW_G_RICH_ACC", [
    ("coin", "coin", "text"), ("accountAddress", "account_address", "text"), ("balance", "balance", "number")],
    ["ts", "coin"]) + "\nSELECT ts, coin, account_address, balance FROM stored"

INGEST_SPECIAL_EVENTS_SQL = _stored_sql("RAW_B_SPECIAL_EVT", [("event", "event", "text")], ["ts"]) + \
    "\nSELECT ts, event FROM stored"

INGEST_RECOMMENDATIONS_SQL = _stored_sql("RAW_G_RECOMM", [
    ("token", "token", "text"), ("score", "score", "number"), ("price", "price", "number")], ["ts"]) + \
    "\nSELECT ts, token, score, price FROM stored"

BTC_BLOCK_CUBE_SQL = _BTC_STATS + """
SELECT CAST(ts AS DATE) AS date, avg(block_time) AS block_time, avg(next_retarget) AS next_retarget,
       avg(difficulty) AS difficulty, avg(estimated_sent) AS estimated_sent, avg(miners_revenue) AS miners_revenue,
       avg(block_size) AS block_size, count(*) AS row_count
FROM stored GROUP BY 1"""

_AGED = """,
    params AS (SELECT (SELECT max(TRY_CAST(value AS BIGINT)) FROM app_settings WHERE name = 'aggregation_delay') AS delay,
                      (SELECT max(aggregation_interval) FROM topic_settings WHERE topic = '{topic}') AS step),
    aged AS (SELECT s.*, CAST(epoch(TIMESTAMPTZ '2024-05-01 00:00:00+00') - epoch(s.ts) AS BIGINT) AS age,
                    p.delay, p.step FROM stored s, params p)"""

COMPACT_PRICES_SQL = _PRICES + _AGED.format(topic="RAW_G_PRICES") + """
SELECT ts, coin, price, market_cap, volume_24h, change_24h FROM aged WHERE age <= delay
UNION ALL
SELECT min(ts), coin, avg(price), max(market_cap), avg(volume_24h), avg(change_24h)
FROM aged WHERE age > delay GROUP BY ceil(age / step), coin"""

COMPACT_EXCHANGE_PRICES_SQL = _EXCHANGE_PRICES + _AGED.format(topic="RAW_G_PRICE_VOLA") + """
SELECT ts, coin, stock_market, price FROM aged WHERE age <= delay
UNION ALL
SELECT min(ts), coin, stock_market, avg(price) FROM aged WHERE age > delay
GROUP BY ceil(age / step), coin, stock_market"""

COMPACT_BTC_STATS_SQL = _BTC_STATS + _AGED.format(topic="RAW_B_BLOCK") + """
SELECT ts, block_time, next_retarget, difficulty, estimated_sent, miners_revenue, block_size FROM aged WHERE age <= delay
UNION ALL
SELECT min(ts), avg(block_time), avg(next_retarget), avg(difficulty), avg(estimated_sent), avg(miners_revenue),
       CAST(NULL AS BIGINT)
FROM aged WHERE age > delay GROUP BY ceil(age / step)"""


INGEST_FETCH_ERRORS_SQL = _stored_sql("RAW_FETCH_ERRORS", [
    ("topic", "api", "text"), ("error", "message", "text"), ("type", "error_type", "whole")], ["api", "ts"]) + \
    "\nSELECT api, ts, message FROM stored"

INGEST_SENTIMENT_SQL = _stored_sql("RAW_G_STOCKTWITS_FETCHER", [
    ("msgId", "msg_id", "whole"), ("sentiment", "sentiment", "whole"), ("sentimentScore", "sentiment_score", "number"),
    ("weightedScore", "weighted_score", "number"), ("coin", "coin", "text")], ["msg_id", "coin"]) + """
SELECT ts, msg_id, coin, CAST(sentiment AS INTEGER) AS sentiment, sentiment_score, weighted_score FROM stored"""

_TOKEN_METRICS = _stored_sql("RAW_E_TOKEN", [
    ("token", "token", "text"), ("address", "address", "text"), ("name", "name", "text"),
    ("holdersCount", "holders_count", "whole"), ("issuancesCount", "issuances_count", "whole"),
    ("txsCount", "txs_count", "whole"), ("marketCapUsd", "market_cap_usd", "number"),
    ("availableSupply", "available_supply", "number"), ("rate", "rate", "number"),
    ("volume24h", "volume_24h", "number")], ["ts", "token"])

INGEST_TOKEN_METRICS_SQL = _TOKEN_METRICS + """
SELECT ts, token, holders_count, issuances_count, txs_count, coalesce(market_cap_usd, 0) AS market_cap_usd,
       coalesce(available_supply, 0) AS available_supply, rate, volume_24h FROM stored"""

_ETH_BLOCKS = _stored_sql("RAW_E_BLOCK", [
    ("identifier", "identifier", "whole"), ("size", "size", "whole"), ("difficulty", "difficulty", "number"),
    ("gasLimit", "gas_limit", "number"), ("gasUsed", "gas_used", "number"),
    ("noOfTransactions", "no_of_transactions", "whole")], ["identifier"], last=True)

INGEST_ETH_BLOCKS_SQL = _ETH_BLOCKS + """
SELECT ts, identifier, size, difficulty, gas_limit, gas_used, no_of_transactions FROM stored"""

ETH_BLOCK_CUBE_SQL = _ETH_BLOCKS + """
SELECT CAST(ts AS DATE) AS date, avg(size) AS size, avg(difficulty) AS difficulty, avg(gas_limit) AS gas_limit,
       avg(gas_used) AS gas_used, avg(no_of_transactions) AS no_of_transactions, count(*) AS blocks
FROM stored GROUP BY 1"""

COMPACT_ETH_BLOCKS_SQL = _ETH_BLOCKS + _AGED.format(topic="RAW_E_BLOCK") + """
SELECT ts, identifier, size, difficulty, gas_limit, gas_used, no_of_transactions FROM aged WHERE age <= delay
UNION ALL
SELECT min(ts), min(identifier), CAST(floor(avg(size)) AS BIGINT), avg(difficulty), avg(gas_limit), avg(gas_used),
       CAST(ceil(avg(no_of_transactions)) AS BIGINT)
FROM aged WHERE age > delay GROUP BY ceil(age / step)"""

INGEST_HEARTBEATS_SQL = """
WITH raw AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM feed_messages
             WHERE topic = 'RAW_HEALTH_CHECKS'),
parsed AS (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM raw)
SELECT json_extract_string(j, '$') AS api, max("timestamp") AS last_ping FROM parsed
WHERE j IS NOT NULL AND json_type(j) = 'VARCHAR' GROUP BY 1"""


_GAS = _stored_sql("RAW_E_GASSTATION", [
    ("safeGasPrice", "safe_gas_price", "number"), ("blockNumber", "block_number", "whole"),
    ("blockTime", "block_time", "number")], ["block_number"], timed=False)

INGEST_GAS_QUOTES_SQL = _GAS + "\nSELECT block_number, safe_gas_price, block_time FROM stored"

BLOCKS_WITH_GAS_SQL = f"""
SELECT b.ts, b.identifier, b.size, b.difficulty, b.gas_limit, b.gas_used, b.no_of_transactions,
       g.safe_gas_price, g.block_time
FROM ({INGEST_ETH_BLOCKS_SQL}) b JOIN ({INGEST_GAS_QUOTES_SQL}) g ON g.block_number = b.identifier"""

INGEST_GINI_SQL = _stored_sql("RAW_G_GINI", [
    ("date", "date_text", "text"), ("coin", "coin", "text"), ("gini", "gini", "number")], ["date", "coin"],
    timed=False).replace("FROM checked),", ", CAST(try_strptime(json_extract_string(j, '$.date'), '%Y-%m-%d') AS DATE) AS date FROM checked),", 1) + """
SELECT date, coin, gini FROM stored"""

INGEST_TOKEN_DIMENSION_SQL = _TOKEN_METRICS.split("stored AS")[0].rstrip().rstrip(",") + """
SELECT token AS symbol, arg_min(address, (arrival, p, o)) AS address, arg_min(name, (arrival, p, o)) AS name
FROM rows WHERE token IS NOT NULL GROUP BY token"""


_NODE_MESSAGES = """
    WITH raw AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM feed_messages
                 WHERE topic IN ('RAW_G_NODE_DISTRIBUTION', 'RAW_G_N_PER_TIME')),
    parsed AS (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM raw),
    checked AS (
        SELECT * FROM parsed
        WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
          AND coalesce(json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), true)
          AND coalesce(json_type(j, '$.coin') IN ('VARCHAR', 'NULL'), true)
          AND (topic = 'RAW_G_N_PER_TIME' OR (
               coalesce(json_type(j, '$.nodeCount') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
               AND coalesce(json_type(j, '$.countries') = 'NULL' OR (json_type(j, '$.countries') = 'OBJECT' AND
                   coalesce(list_bool_and(list_transform(json_keys(j, '$.countries'),
                       lambda k: json_type(json_extract(j, '$.countries'), '$."' || k || '"') IN ('VARCHAR', 'NULL'))),
                       true)), true)))
          AND (topic = 'RAW_G_NODE_DISTRIBUTION' OR
               coalesce(json_type(j, '$.numOfNodes') IN ('UBIGINT', 'BIGINT', 'NULL'), true))),
    msgs AS (SELECT topic, coalesce(to_timestamp(floor(json_extract(j, '$.timestamp')::DOUBLE)),
                                    date_trunc('second', "timestamp")) AS ts,
                    json_extract_string(j, '$.coin') AS coin,
                    CASE WHEN topic = 'RAW_G_NODE_DISTRIBUTION' THEN json_extract(j, '$.nodeCount')::BIGINT
                         ELSE json_extract(j, '$.numOfNodes')::BIGINT END AS num_of_nodes,
                    j, "timestamp" AS arrival, "partition" AS p, "offset" AS o FROM checked),
    entries AS (SELECT m.ts, m.coin, m.arrival, m.p, m.o, e.key AS country,
                       CAST(trunc(TRY_CAST(json_extract_string(e.value, '$') AS DOUBLE)) AS BIGINT) AS nodes
                FROM msgs m, json_each(m.j, '$.countries') e WHERE m.topic = 'RAW_G_NODE_DISTRIBUTION'),
    countries_stored AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ts, country, coin ORDER BY arrival, p, o) AS rn
        FROM entries WHERE coin IS NOT NULL) WHERE rn = 1),
    totals_stored AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ts, coin ORDER BY arrival, p, o) AS rn
        FROM msgs WHERE coin IS NOT NULL) WHERE rn = 1)"""

INGEST_NODE_COUNTRIES_SQL = _NODE_MESSAGES + "\nSELECT ts, country, coin, nodes FROM countries_stored"

INGEST_NODE_TOTALS_SQL = _NODE_MESSAGES + "\nSELECT ts, coin, num_of_nodes FROM totals_stored"

NODE_GEO_SQL = _NODE_MESSAGES + """
SELECT s.ts, s.coin, c.latitude, c.longitude, s.nodes FROM countries_stored s
JOIN country_codes c ON c.iso_code = s.country"""


_ARRIVAL_SOURCES = [
    ("RAW_B_BLOCK", INGEST_BTC_STATS_SQL, "ts"), ("RAW_E_BLOCK", INGEST_ETH_BLOCKS_SQL, "ts"),
    ("RAW_E_TOKEN", INGEST_TOKEN_METRICS_SQL, "ts"), ("RAW_G_GINI", INGEST_GINI_SQL, "date"),
    ("RAW_G_NEWS", INGEST_SENTIMENT_SQL, "ts"), ("RAW_G_NODE_DISTRIBUTION", INGEST_NODE_COUNTRIES_SQL, "ts"),
    ("RAW_G_N_PER_TIME", INGEST_NODE_TOTALS_SQL, "ts"), ("RAW_G_PRICES", INGEST_PRICES_SQL, "ts"),
    ("RAW_G_PRICE_VOLA", INGEST_EXCHANGE_PRICES_SQL, "ts"), ("RAW_G_RICH_ACC", INGEST_RICH_ACCOUNTS_SQL, "ts"),
]

LAST_ARRIVALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{label}' AS topic, (SELECT CAST(max({col}) AS TIMESTAMPTZ) FROM ({sql}) t) AS last_arrival"
    for label, sql, col in _ARRIVAL_SOURCES)

DATA_FRESHNESS_SQL = f"""
SELECT a.topic, a.last_arrival,
       CASE WHEN floor((epoch_us(TIMESTAMPTZ '2024-05-01 00:00:00+00') - epoch_us(a.last_arrival)) / 1000000)
                 > s.fetch_interval THEN 'late' ELSE 'on-time' END AS status
FROM ({LAST_ARRIVALS_SQL}) a JOIN topic_settings s ON s.topic = a.topic"""

HEALTH_STATUS_SQL = f"""
SELECT h.api, h.last_ping,
       CASE WHEN floor((epoch_us(TIMESTAMPTZ '2024-05-01 00:00:00+00') - epoch_us(h.last_ping)) / 1000000)
                 > (SELECT max(TRY_CAST(value AS BIGINT)) FROM app_settings WHERE name = 'health_ping_interval')
            THEN 'down' ELSE 'up' END AS status
FROM ({INGEST_HEARTBEATS_SQL}) h"""

COMPACT_NODE_COUNTRIES_SQL = _NODE_MESSAGES + """,
    stored AS (SELECT ts, country, coin, nodes FROM countries_stored)""" + _AGED.format(
    topic="RAW_G_NODE_DISTRIBUTION") + """
SELECT ts, country, coin, nodes FROM aged WHERE age <= delay
UNION ALL
SELECT min(ts), country, coin, CAST(ceil(avg(nodes)) AS BIGINT) FROM aged WHERE age > delay
GROUP BY ceil(age / step), country, coin"""

SENTIMENT_PRICE_REACTION_SQL = f"""
WITH m AS ({INGEST_SENTIMENT_SQL}), p AS (SELECT * FROM ({INGEST_PRICES_SQL}) WHERE price IS NOT NULL),
starts AS (SELECT m.coin, m.sentiment, m.ts + INTERVAL 86400 SECOND AS later, p.price
           FROM m ASOF JOIN p ON m.coin = p.coin AND m.ts >= p.ts WHERE p.price > 0),
ends AS (SELECT s.coin, s.sentiment, p.price / s.price - 1 AS change
         FROM starts s ASOF JOIN p ON s.coin = p.coin AND s.later >= p.ts
         JOIN (SELECT coin, max(ts) AS last FROM p GROUP BY coin) q ON q.coin = s.coin AND s.later <= q.last)
SELECT coin, sentiment, count(*) AS messages, count(*) FILTER (change > 0) AS rises, avg(change) AS mean_change
FROM ends GROUP BY coin, sentiment"""


def _measures_sql() -> str:
    """Every watched measure as ``topic, series, measure, ts, place, value``."""
    tables = [
        ("RAW_G_PRICES", INGEST_PRICES_SQL, "coin", ["price", "market_cap", "volume_24h", "change_24h"]),
        ("RAW_G_PRICE_VOLA", INGEST_EXCHANGE_PRICES_SQL, "coin || '/' || stock_market", ["price"]),
        ("RAW_E_BLOCK", INGEST_ETH_BLOCKS_SQL, "'ETH'", ["size", "difficulty", "gas_limit", "gas_used", "no_of_transactions"]),
        ("RAW_B_BLOCK", INGEST_BTC_STATS_SQL, "'BTC'",
         ["block_time", "next_retarget", "difficulty", "estimated_sent", "miners_revenue", "block_size"]),
        ("RAW_E_TOKEN", INGEST_TOKEN_METRICS_SQL, "token",
         ["holders_count", "issuances_count", "txs_count", "market_cap_usd", "available_supply", "rate", "volume_24h"]),
        ("RAW_G_N_PER_TIME", INGEST_NODE_TOTALS_SQL, "coin", ["num_of_nodes"]),
        ("RAW_G_RICH_ACC", INGEST_RICH_ACCOUNTS_SQL, "coin", ["balance"])]
    return "\nUNION ALL\n".join(
        f"SELECT '{topic}' AS topic, {series} AS series, '{column}' AS measure, ts, "
        f"{'identifier' if topic == 'RAW_E_BLOCK' else 0} AS place, CAST({column} AS DOUBLE) AS value FROM ({sql})"
        for topic, sql, series, columns in tables for column in columns)


KPI_ALERTS_SQL = f"""
WITH v AS (SELECT * FROM ({_measures_sql()}) WHERE value IS NOT NULL),
scored AS (
    SELECT v.*, notification_lower AS low, notification_upper AS high,
           CASE notification_type
               WHEN 'CHANGE' THEN value - lag(value) OVER w
               WHEN 'DIST' THEN CASE WHEN min(value) OVER earlier < max(value) OVER earlier
                                     THEN (value - avg(value) OVER earlier) / stddev_pop(value) OVER earlier END END AS score
    FROM v JOIN topic_settings USING (topic)
    WINDOW w AS (PARTITION BY topic, series, measure ORDER BY ts, place),
           earlier AS (PARTITION BY topic, series, measure ORDER BY ts, place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT topic, series, measure, ts, value, score FROM scored WHERE score < low OR score > high"""
