"""Landed API responses (source, fetched_at, body) to KPI records and error rows.

Normalisers take ``keep``, names of response columns to put before the record's own.
Bodies are parsed once into a VARIANT; each source's fields are read by path
with their JSON type checked, so bad payloads become error rows instead of
stopping a job.  All work stays in Spark expressions; per-body maps are built
with higher-order array functions, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import json_shape as J
from ..functions.text import text_number
from ..functions.timefns import in_time_range

# Topic each source publishes to; error rows carry it as their api.
SOURCE_TOPIC = {
    "quotes": "RAW_G_PRICES",
    "exchange_markets": "RAW_G_PRICE_VOLA",
    "btc_stats": "RAW_B_BLOCK",
    "eth_block": "RAW_E_BLOCK",
    "gas_station": "RAW_E_GASSTATION",
    "token_listing": "RAW_E_TOKEN",
    "btc_nodes": "RAW_G_NODE_DISTRIBUTION",
    "eth_nodes": "RAW_G_NODE_DISTRIBUTION",
    "messages:BTC.X": "RAW_G_STOCKTWITS_FETCHER",
    "messages:ETH.X": "RAW_G_STOCKTWITS_FETCHER",
    "rich_list:BTC": "RAW_G_RICH_ACC",
    "rich_list:ETH": "RAW_G_RICH_ACC",
}

# Coins priced per exchange.
EXCHANGE_COINS = ("BTC", "ETH")

TOKEN_FIELDS = ["symbol", "address", "name", "holdersCount", "issuancesCount", "txsCount", "price"]
TOKEN_PRICE_FIELDS = ["ts", "marketCapUsd", "availableSupply", "rate", "volume24h"]

# Rich-list page parts: the first body row of table tblOne, its first link
# text and the first cell's data-val attribute in that row.
RICH_TABLE = r"""(?is)<table\b[^>]*\sid\s*=\s*(?:"tblOne"|'tblOne'|tblOne(?=[\s>]))[^>]*>(.*?)</table>"""
RICH_ROW = r"(?is)<tbody\b[^>]*>\s*(<tr\b.*?</tr>)"
RICH_LINK = r"(?is)<a\b[^>]*>(.*?)</a>"
RICH_VALUE = r"""(?is)<td\b[^>]*\sdata-val\s*=\s*["']([^"']*)["']"""


def responses(raw: DataFrame, *sources: str) -> DataFrame:
    """Responses of the given sources with the parsed body ``v``."""
    return J.with_parsed(raw.filter(F.col("source").isin(*sources)).select("source", "fetched_at", "body"), "body")


def _num(v: Column, field: str) -> Column:
    return J.get(v, field, J.NUMBER)


def _seconds_to_ts(seconds: Column) -> Column:
    """A timestamp with its fraction of a second; null out of the timestamp range."""
    return F.timestamp_seconds(F.when(in_time_range(seconds), seconds))


def _whole(v: Column, field: str) -> Column:
    return F.when(J.has_kind(v, field, J.NUMBER), F.try_variant_get(v, "$." + field, "bigint"))


def _rich_row(body: Column) -> Column:
    """The first body row inside the rich-list table, and never one of a later table."""
    return F.regexp_extract(F.regexp_extract(body, RICH_TABLE, 1), RICH_ROW, 1)


def body_ok(source: str, v: Column, body: Column) -> Column:
    """Whether a body has the top-level part its source needs."""
    obj = J.is_object(v)
    checks = {
        "quotes": obj & J.type_of(v, "data").startswith("OBJECT"),
        "exchange_markets": obj & J.type_of(v, "result").startswith("OBJECT"),
        "btc_stats": obj & J.present(v, "timestamp") & J.has_kind(v, "timestamp", J.NUMBER)
        & ~J.is_void(v, "timestamp") & in_time_range(F.try_variant_get(v, "$.timestamp", "double") / 1000),
        "eth_block": obj & J.present(v, "number"),
        "gas_station": obj & J.present(v, "blockNum"),
        "token_listing": obj & J.type_of(v, "tokens").startswith("ARRAY"),
        "btc_nodes": obj & J.type_of(v, "nodes").startswith("OBJECT"),
        "eth_nodes": J.is_array(v),
        "messages": obj & J.type_of(v, "messages").startswith("ARRAY"),
        "rich_list": F.length(_rich_row(body)) > 0,
    }
    key = source.split(":")[0]
    return F.coalesce(checks[key], F.lit(False))


def _split(resp: DataFrame, source_kind: str) -> tuple[DataFrame, DataFrame]:
    ok = body_ok(source_kind, F.col("v"), F.col("body"))
    good = resp.filter(ok)
    bad = resp.filter(~ok).select(_api(), F.col("fetched_at").alias("ts"),
                                  F.lit(f"unusable {source_kind} response").alias("message"))
    return good, bad


def _api() -> Column:
    expr = None
    for source, topic in SOURCE_TOPIC.items():
        expr = F.when(F.col("source") == source, topic) if expr is None else expr.when(
            F.col("source") == source, topic)
    return expr.alias("api")


# ---- quotes -------------------------------------------------------------------------------------

def quotes(raw: DataFrame, assets: DataFrame, keep: tuple = ()) -> tuple[DataFrame, DataFrame]:
    """One price row per tracked asset present in each quote response.

    The asset table is a fixed lookup of a handful of rows, broadcast to pair
    each response with every tracked asset.
    """
    good, bad = _split(responses(raw, "quotes"), "quotes")
    data = F.try_variant_get(F.col("v"), "$.data", "map<string,variant>")
    tracked = F.broadcast(assets.select("short_name", F.col("asset_id").cast("string").alias("asset_key")))
    pairs = good.select("source", "fetched_at", data.alias("data")).crossJoin(tracked)
    entry = F.element_at(F.col("data"), F.col("asset_key"))
    usd = F.variant_get(entry, "$.quote.USD", "variant")
    with_entry = pairs.withColumn("usd", usd).withColumn("has_entry", F.map_contains_key(F.col("data"), F.col("asset_key")))
    rows = with_entry.filter("has_entry").select(*keep,
        F.col("fetched_at").alias("ts"), F.col("short_name").alias("coin"),
        _num(F.col("usd"), "price").alias("price"), _num(F.col("usd"), "market_cap").alias("market_cap"),
        _num(F.col("usd"), "volume_24h").alias("volume_24h"),
        (_num(F.col("usd"), "percent_change_24h") / F.lit(100.0)).alias("change_24h"))
    missing = with_entry.filter(~F.col("has_entry")).select(
        F.lit(SOURCE_TOPIC["quotes"]).alias("api"), F.col("fetched_at").alias("ts"),
        F.concat(F.lit("asset "), F.col("short_name"), F.lit(" missing from quotes")).alias("message"))
    return rows, bad.unionByName(missing)


# ---- exchange markets ---------------------------------------------------------------------------

def exchange_prices(raw: DataFrame, markets: DataFrame, keep: tuple = ()) -> tuple[DataFrame, DataFrame]:
    """Prices of BTC and ETH on each configured exchange; missing markets are errors."""
    good, bad = _split(responses(raw, "exchange_markets"), "exchange_markets")
    result = F.try_variant_get(F.col("v"), "$.result", "map<string,variant>")
    coins = good.sparkSession.createDataFrame([(c,) for c in EXCHANGE_COINS], "coin string")
    pairs = F.broadcast(markets.select("short_name", "long_name", "quote_currency").crossJoin(coins))
    joined = good.select("fetched_at", result.alias("result")).crossJoin(pairs)
    key = F.concat(F.lit("market:"), F.col("long_name"), F.lit(":"), F.lower("coin"), F.col("quote_currency"))
    value = F.element_at(F.col("result"), key)
    price = F.when(J.type_of(value).isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                   | J.type_of(value).startswith("DECIMAL"), F.try_variant_get(value, "$", "double"))
    priced = joined.withColumn("price", price).withColumn("key", key)
    rows = priced.filter(F.col("price").isNotNull()).select(*keep,
        F.col("fetched_at").alias("ts"), "coin", F.col("short_name").alias("stock_market"), "price")
    missing = priced.filter(F.col("price").isNull()).select(
        F.lit(SOURCE_TOPIC["exchange_markets"]).alias("api"), F.col("fetched_at").alias("ts"),
        F.concat(F.lit("market "), F.col("key"), F.lit(" missing")).alias("message"))
    return rows, bad.unionByName(missing)


# ---- Bitcoin statistics -------------------------------------------------------------------------

def btc_stats(raw: DataFrame, keep: tuple = ()) -> tuple[DataFrame, DataFrame]:
    good, bad = _split(responses(raw, "btc_stats"), "btc_stats")
    v = F.col("v")
    millis = F.floor(F.try_variant_get(v, "$.timestamp", "decimal(38,6)")).cast("bigint")
    rows = good.select(*keep,
        F.timestamp_millis(millis).alias("ts"), _num(v, "minutes_between_blocks").alias("block_time"),
        _num(v, "nextretarget").alias("next_retarget"), _num(v, "difficulty").alias("difficulty"),
        _num(v, "estimated_btc_sent").alias("estimated_sent"),
        _num(v, "miners_revenue_btc").alias("miners_revenue"), _whole(v, "blocks_size").alias("block_size"))
    return rows, bad


# ---- polls emitted only on change ---------------------------------------------------------------

def emit_on_change(polls: DataFrame, key: str, time: str = "fetched_at") -> DataFrame:
    """Drop a poll whose ``key`` equals the previous poll's (null equals null).

    Polls are compared by ``time``; at equal times null comes first, then the
    smaller key.  Each hour of polls is compared in a task of its own, and its
    first one with the last one of the latest hour before that has any.  Only
    a table with one row per hour is ordered as a whole.
    """
    hour, order = F.date_trunc("hour", time), [F.col(time).asc(), F.col(key).asc_nulls_first()]
    polls = polls.withColumn("_hour", hour)
    last = polls.groupBy(F.col("_hour").alias("_of")).agg(F.max_by(F.struct(key), F.struct(time, key)).alias("_last"))
    before = last.select("_of", F.lag("_last").over(Window.orderBy("_of")).alias("_before"))
    found = F.coalesce(F.lag(F.struct(key)).over(Window.partitionBy("_hour").orderBy(*order)), F.col("_before"))
    compared = polls.join(before, F.col("_hour") == F.col("_of")).withColumn("_previous", found)
    return (compared.filter(F.col("_previous").isNull() | ~F.col(key).eqNullSafe(F.col(f"_previous.{key}")))
            .drop("_hour", "_of", "_before", "_previous"))


def block_polls(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every usable poll of the latest block, with its poll time."""
    good, bad = _split(responses(raw, "eth_block"), "eth_block")
    v = F.col("v")
    txs = F.when(J.type_of(v, "transactions").startswith("ARRAY"),
                 F.array_size(F.try_variant_get(v, "$.transactions", "array<variant>")))
    return good.select(
        "fetched_at", F.col("fetched_at").alias("ts"), _whole(v, "number").alias("identifier"), _whole(v, "size").alias("size"),
        _num(v, "difficulty").alias("difficulty"), _num(v, "gasLimit").alias("gas_limit"),
        _num(v, "gasUsed").alias("gas_used"), txs.cast("bigint").alias("no_of_transactions")), bad


def gas_polls(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every usable poll of the gas station, with its poll time."""
    good, bad = _split(responses(raw, "gas_station"), "gas_station")
    v = F.col("v")
    return good.select("fetched_at", _num(v, "safeLow").alias("safe_gas_price"), _whole(v, "blockNum").alias("block_number"),
                       _num(v, "block_time").alias("block_time")), bad


def eth_blocks(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    polls, bad = block_polls(raw)
    return emit_on_change(polls, "identifier").drop("fetched_at"), bad


def gas_quotes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    polls, bad = gas_polls(raw)
    return emit_on_change(polls, "block_number").drop("fetched_at"), bad


# ---- token listing ------------------------------------------------------------------------------

def token_listing(raw: DataFrame, keep: tuple = ()) -> tuple[DataFrame, DataFrame]:
    """One row per listed token whose price is an object.

    Entries whose price is false are skipped before anything else is checked;
    other incomplete entries are errors.
    """
    good, bad = _split(responses(raw, "token_listing"), "token_listing")
    entries = good.select("fetched_at", F.explode(
        F.try_variant_get(F.col("v"), "$.tokens", "array<variant>")).alias("t"))
    t = F.col("t")
    price = F.variant_get(t, "$.price", "variant")
    price_type = J.type_of(price)
    lacking = F.lit(False)
    for name in TOKEN_FIELDS:
        lacking = lacking | ~J.present(t, name)
    price_obj = F.coalesce(price_type.startswith("OBJECT"), F.lit(False))
    price_lacking = F.lit(False)
    for name in TOKEN_PRICE_FIELDS:
        price_lacking = price_lacking | ~J.present(price, name)
    flagged = entries.withColumn("price", price).withColumn(
        "unpriced", F.coalesce(F.try_variant_get(price, "$", "boolean") == F.lit(False), F.lit(False))
        & price_type.startswith("BOOLEAN")).withColumn(
        "lacking", F.coalesce(~J.is_object(t) | lacking | (price_obj & price_lacking), F.lit(True)))
    p = F.col("price")
    rows = flagged.filter(~F.col("lacking") & price_obj).select(*keep,
        _seconds_to_ts(F.try_variant_get(p, "$.ts", "decimal(38,6)")).alias("ts"),
        J.get(t, "symbol", J.TEXT).alias("token"), J.get(t, "address", J.TEXT).alias("address"),
        J.get(t, "name", J.TEXT).alias("name"), _whole(t, "holdersCount").alias("holders_count"),
        _whole(t, "issuancesCount").alias("issuances_count"), _whole(t, "txsCount").alias("txs_count"),
        _num(p, "marketCapUsd").alias("market_cap_usd"), _num(p, "availableSupply").alias("available_supply"),
        _num(p, "rate").alias("rate"), _num(p, "volume24h").alias("volume_24h"))
    errors = flagged.filter(F.col("lacking") & ~F.coalesce("unpriced", F.lit(False))).select(
        F.lit(SOURCE_TOPIC["token_listing"]).alias("api"), F.col("fetched_at").alias("ts"),
        F.lit("token entry lacks a field").alias("message"))
    return rows, bad.unionByName(errors)


# ---- node counts --------------------------------------------------------------------------------

def _with_counts(df: DataFrame, codes: Column, name: str) -> DataFrame:
    """Add a map from each distinct code of an array to its number of occurrences.

    The codes are sorted, and each run of equal ones ends where the next
    begins.  Generators keep the sorted array and the starts of its runs from
    being worked out anew for every element.
    """
    df = df.select("*", F.inline(F.array(F.struct(F.array_sort(codes).alias("_codes")))))
    starts = F.filter(F.sequence(F.lit(0), F.size("_codes") - 1),
                      lambda i: (i == 0) | (F.get("_codes", i) != F.get("_codes", i - 1)))
    starts = F.when(F.size("_codes") > 0, starts).otherwise(F.array().cast("array<int>"))
    df = df.select("*", F.inline(F.array(F.struct(starts.alias("_starts")))))
    counts = F.transform("_starts", lambda at, k: F.struct(
        F.get("_codes", at).alias("key"), (F.coalesce(F.get("_starts", k + 1), F.size("_codes")) - at).cast("bigint").alias("value")))
    return df.withColumn(name, F.map_from_entries(counts)).drop("_codes", "_starts")


def btc_node_counts(raw: DataFrame, keep: tuple = ()) -> tuple[DataFrame, DataFrame]:
    """Nodes per country code (array position 7 of each node) plus the reported total."""
    good, bad = _split(responses(raw, "btc_nodes"), "btc_nodes")
    nodes = F.try_variant_get(F.col("v"), "$.nodes", "map<string,array<variant>>")
    codes = F.filter(F.transform(F.map_values(nodes), lambda a: F.when(
        F.schema_of_variant(F.get(a, 7)) == "STRING", F.try_variant_get(F.get(a, 7), "$", "string"))),
        lambda c: c.isNotNull())
    rows = _with_counts(good, codes, "countries").select(*keep,
        _seconds_to_ts(F.try_variant_get(F.col("v"), "$.timestamp", "decimal(38,6)")).alias("ts"),
        F.lit("BTC").alias("coin"), _whole(F.col("v"), "total_nodes").alias("node_count"), "countries")
    return rows, bad


def eth_node_census(raw: DataFrame, keep: tuple = ()) -> tuple[DataFrame, DataFrame]:
    """Census entries without zero counts: last value per code, total of all kept values."""
    good, bad = _split(responses(raw, "eth_nodes"), "eth_nodes")
    entries = F.transform(F.try_variant_get(F.col("v"), "$", "array<variant>"), lambda e: F.struct(
        F.try_variant_get(e, "$.code", "string").alias("code"),
        F.try_variant_get(e, "$.value", "bigint").alias("value")))
    kept = F.filter(entries, lambda e: e["code"].isNotNull() & (F.coalesce(e["value"], F.lit(1)) != 0))
    last = F.filter(kept, lambda e, i: ~F.exists(
        F.slice(kept, i + 2, F.greatest(F.size(kept), F.lit(1))), lambda y: y["code"] == e["code"]))
    total = F.aggregate(kept, F.lit(0).cast("bigint"),
                        lambda acc, e: acc + F.coalesce(e["value"], F.lit(0).cast("bigint")))
    rows = good.select(*keep,
        F.col("fetched_at").alias("ts"), F.lit("ETH").alias("coin"), total.alias("node_count"),
        F.map_from_entries(F.transform(last, lambda e: F.struct(e["code"].alias("key"),
                                                                 e["value"].alias("value")))).alias("countries"))
    return rows, bad


# ---- messages -----------------------------------------------------------------------------------

def message_items(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every message entry of every usable poll, with its poll time and array position."""
    resp = responses(raw, "messages:BTC.X", "messages:ETH.X")
    good, bad = _split(resp, "messages")
    coin = F.regexp_extract("source", r"^messages:([A-Z]+)\.X$", 1)
    items = good.select(coin.alias("coin"), "fetched_at", F.posexplode(
        F.try_variant_get(F.col("v"), "$.messages", "array<variant>")).alias("pos", "m"))
    m = F.col("m")
    tag = F.variant_get(m, "$.entities.sentiment.basic", "variant")
    parsed = items.select(
        "coin", "fetched_at", "pos", _whole(m, "id").alias("msg_id"),
        J.get(m, "body", J.TEXT).alias("body"),
        F.try_to_timestamp(J.get(m, "created_at", J.TEXT), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
        .alias("created_at"),
        F.when(J.is_text(tag), F.try_variant_get(tag, "$", "string")).alias("tag"))
    return parsed.filter(F.col("msg_id").isNotNull()), bad


def messages(raw: DataFrame, keep: tuple = ()) -> tuple[DataFrame, DataFrame]:
    """One row per (coin, message id), from the earliest poll and first array position."""
    keyed, bad = message_items(raw)
    first = keyed.groupBy("coin", "msg_id").agg(F.min_by(
        F.struct("created_at", "body", "tag", "fetched_at", "pos"), F.struct("fetched_at", "pos")).alias("w"))
    rows = first.select(*[f"w.{c}" for c in keep], "coin", "msg_id", "w.created_at", "w.body", "w.tag")
    return rows, bad


# ---- rich lists ---------------------------------------------------------------------------------

def rich_list(raw: DataFrame, keep: tuple = ()) -> tuple[DataFrame, DataFrame]:
    """Top account and balance from the first body row of table tblOne."""
    resp = raw.filter(F.col("source").isin("rich_list:BTC", "rich_list:ETH")).withColumn(
        "v", F.lit(None))
    good, bad = _split(resp, "rich_list")
    row = _rich_row(F.col("body"))
    rows = good.select(*keep,
        F.col("fetched_at").alias("ts"), F.regexp_extract("source", r"^rich_list:(\w+)$", 1).alias("coin"),
        F.regexp_replace(F.regexp_extract(row, RICH_LINK, 1), "<[^>]*>", "").alias("account_address"),
        text_number(F.regexp_extract(row, RICH_VALUE, 1)).alias("balance"))
    return rows, bad


# Fetchers whose only errors are unusable bodies and entries; block and gas
# polls are left to ``_split``, which doesn't rank them.
NORMALIZERS_NEEDING_NOTHING = (btc_stats, token_listing, btc_node_counts, eth_node_census, messages, rich_list)
POLLED = ("eth_block", "gas_station")


def fetch_errors(raw: DataFrame, assets: DataFrame, markets: DataFrame) -> DataFrame:
    """Error rows of every fetcher: unusable bodies, missing assets and markets, bad entries."""
    out = quotes(raw, assets)[1].unionByName(exchange_prices(raw, markets)[1])
    for normalizer in NORMALIZERS_NEEDING_NOTHING:
        out = out.unionByName(normalizer(raw)[1])
    for source in POLLED:
        out = out.unionByName(_split(responses(raw, source), source)[1])
    return out
