"""Topic record layouts, routes and the stored tables they feed.

Each raw topic carries one JSON record per message, with camelCase field
names.  ``TOPIC_FIELDS`` lists, per topic, the JSON field, the stored column
and its JSON kind; ``ROUTES`` sends each topic to its layer and target tables.
"""

from __future__ import annotations

from .functions.json_shape import NUMBER, TEXT, TEXT_MAP, WHOLE

HEALTH_TOPIC = "RAW_HEALTH_CHECKS"
ERROR_TOPIC = "RAW_FETCH_ERRORS"

# Record fields per topic: (JSON field, stored column, JSON kind).
TOPIC_FIELDS: dict[str, list[tuple[str, str, str]]] = {
    "RAW_G_PRICES": [
        ("timestamp", "timestamp", NUMBER), ("coin", "coin", TEXT), ("price", "price", NUMBER),
        ("marketCap", "market_cap", NUMBER), ("volume24h", "volume_24h", NUMBER),
        ("change24h", "change_24h", NUMBER)],
    "RAW_G_PRICE_VOLA": [
        ("timestamp", "timestamp", NUMBER), ("coin", "coin", TEXT),
        ("stockMarket", "stock_market", TEXT), ("price", "price", NUMBER)],
    "RAW_E_BLOCK": [
        ("timestamp", "timestamp", NUMBER), ("identifier", "identifier", WHOLE), ("size", "size", WHOLE),
        ("difficulty", "difficulty", NUMBER), ("gasLimit", "gas_limit", NUMBER),
        ("gasUsed", "gas_used", NUMBER), ("noOfTransactions", "no_of_transactions", WHOLE)],
    "RAW_B_BLOCK": [
        ("timestamp", "timestamp", NUMBER), ("blockTime", "block_time", NUMBER),
        ("nextRetarget", "next_retarget", NUMBER), ("difficulty", "difficulty", NUMBER),
        ("estimatedSent", "estimated_sent", NUMBER), ("minersRevenue", "miners_revenue", NUMBER),
        ("blockSize", "block_size", WHOLE)],
    "RAW_E_GASSTATION": [
        ("safeGasPrice", "safe_gas_price", NUMBER), ("blockNumber", "block_number", WHOLE),
        ("blockTime", "block_time", NUMBER)],
    "RAW_E_TOKEN": [
        ("timestamp", "timestamp", NUMBER), ("token", "token", TEXT), ("address", "address", TEXT),
        ("name", "name", TEXT), ("holdersCount", "holders_count", WHOLE),
        ("issuancesCount", "issuances_count", WHOLE), ("txsCount", "txs_count", WHOLE),
        ("marketCapUsd", "market_cap_usd", NUMBER), ("availableSupply", "available_supply", NUMBER),
        ("rate", "rate", NUMBER), ("volume24h", "volume_24h", NUMBER)],
    "RAW_G_NODE_DISTRIBUTION": [
        ("timestamp", "timestamp", NUMBER), ("nodeCount", "node_count", WHOLE),
        ("countries", "countries", TEXT_MAP), ("coin", "coin", TEXT)],
    "RAW_G_STOCKTWITS_FETCHER": [
        ("timestamp", "timestamp", NUMBER), ("msgId", "msg_id", WHOLE), ("sentiment", "sentiment", WHOLE),
        ("sentimentScore", "sentiment_score", NUMBER), ("weightedScore", "weighted_score", NUMBER),
        ("coin", "coin", TEXT)],
    "RAW_G_GINI": [("date", "date_text", TEXT), ("coin", "coin", TEXT), ("gini", "gini", NUMBER)],
    "RAW_G_RICH_ACC": [
        ("timestamp", "timestamp", NUMBER), ("coin", "coin", TEXT),
        ("accountAddress", "account_address", TEXT), ("balance", "balance", NUMBER)],
    "RAW_G_N_PER_TIME": [
        ("timestamp", "timestamp", NUMBER), ("coin", "coin", TEXT), ("numOfNodes", "num_of_nodes", WHOLE)],
    "RAW_B_SPECIAL_EVT": [("timestamp", "timestamp", NUMBER), ("event", "event", TEXT)],
    "RAW_G_RECOMM": [
        ("timestamp", "timestamp", NUMBER), ("token", "token", TEXT), ("score", "score", NUMBER),
        ("price", "price", NUMBER)],
    ERROR_TOPIC: [
        ("topic", "api", TEXT), ("timestamp", "timestamp", NUMBER), ("error", "message", TEXT),
        ("type", "error_type", WHOLE)],
}

# Topics whose records carry no time of their own and get none.
UNTIMED_TOPICS = ("RAW_E_GASSTATION", "RAW_G_GINI")

# (topic, layer, target table); a topic with two targets has two rows.
ROUTES: list[tuple[str, str, str]] = [
    ("RAW_G_PRICES", "speed", "prices"),
    ("RAW_G_PRICE_VOLA", "speed", "exchange_prices"),
    ("RAW_E_BLOCK", "speed", "eth_blocks"),
    ("RAW_B_BLOCK", "speed", "btc_stats"),
    ("RAW_G_N_PER_TIME", "speed", "node_totals"),
    ("RAW_G_GINI", "speed", "gini"),
    ("RAW_G_RICH_ACC", "speed", "richest_accounts"),
    ("RAW_B_SPECIAL_EVT", "speed", "special_events"),
    ("RAW_G_RECOMM", "speed", "recommendations"),
    ("RAW_E_GASSTATION", "batch", "gas_quotes"),
    ("RAW_G_NODE_DISTRIBUTION", "batch", "node_countries"),
    ("RAW_G_NODE_DISTRIBUTION", "batch", "node_totals"),
    ("RAW_E_TOKEN", "batch", "token_metrics"),
    ("RAW_E_TOKEN", "batch", "tokens"),
    ("RAW_G_STOCKTWITS_FETCHER", "batch", "sentiment"),
    (HEALTH_TOPIC, "control", "heartbeats"),
    (ERROR_TOPIC, "control", "errors"),
]

ROUTED_TOPICS = sorted({t for t, _, _ in ROUTES})

# Pattern of topics the consumer subscribes to (matched ignoring case).
RAW_TOPIC_PATTERN = "^RAW_"

ENVELOPE_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value string"

# Stored columns of each target table, in output order.
TABLE_COLUMNS: dict[str, list[str]] = {
    "prices": ["ts", "coin", "price", "market_cap", "volume_24h", "change_24h"],
    "exchange_prices": ["ts", "coin", "stock_market", "price"],
    "eth_blocks": ["ts", "identifier", "size", "difficulty", "gas_limit", "gas_used", "no_of_transactions"],
    "btc_stats": ["ts", "block_time", "next_retarget", "difficulty", "estimated_sent", "miners_revenue",
                  "block_size"],
    "gas_quotes": ["block_number", "safe_gas_price", "block_time"],
    "token_metrics": ["ts", "token", "holders_count", "issuances_count", "txs_count", "market_cap_usd",
                      "available_supply", "rate", "volume_24h"],
    "tokens": ["symbol", "address", "name"],
    "node_countries": ["ts", "country", "coin", "nodes"],
    "node_totals": ["ts", "coin", "num_of_nodes"],
    "sentiment": ["ts", "msg_id", "coin", "sentiment", "sentiment_score", "weighted_score"],
    "gini": ["date", "coin", "gini"],
    "richest_accounts": ["ts", "coin", "account_address", "balance"],
    "special_events": ["ts", "event"],
    "recommendations": ["ts", "token", "score", "price"],
    "heartbeats": ["api", "last_ping"],
    "errors": ["api", "ts", "message"],
}
