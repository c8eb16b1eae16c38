"""Rejected rows of all stored tables, found together.

Every row that asks for a place in a keyed table is a claim: the table, the
row's key as text, and the message it came with.  Claims of all tables go
through one aggregation, which finds the first claim of each key, and one join
back, which finds those that came too late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json_shape as J
from ..schemas import ROUTES, TOPIC_FIELDS
from .keyed import ORDER, pick_per_key
from .topics import decode

#: Key columns of each table that takes one row per key.
KEYS = {
    "prices": ["ts", "coin"],
    "exchange_prices": ["ts", "coin", "stock_market"],
    "eth_blocks": ["identifier"],
    "btc_stats": ["ts"],
    "gas_quotes": ["block_number"],
    "token_metrics": ["ts", "token"],
    "node_countries": ["ts", "country", "coin"],
    "node_totals": ["ts", "coin"],
    "sentiment": ["msg_id", "coin"],
    "gini": ["date", "coin"],
    "richest_accounts": ["ts", "coin"],
    "special_events": ["ts"],
    "recommendations": ["ts"],
    "errors": ["api", "ts"],
}

#: Tables in which a repeated key is no error.
SILENT = ("eth_blocks", "gas_quotes")

CLAIM = "struct<target: string, key: array<string>, problem: string>"


def _field(topic: str, column: str) -> Column:
    field, kind = next((f, k) for f, c, k in TOPIC_FIELDS[topic] if c == column)
    return F.try_variant_get(F.col("v"), "$." + field, J.SPARK_TYPE[kind])


def _claim(topic: str, target: str, country: Column | None = None) -> Column:
    parts = {"ts": lambda: F.unix_micros("ts"), "country": lambda: country,
             "date": lambda: F.try_to_date(_field(topic, "date_text"), "yyyy-MM-dd")}
    key = F.array(*[(parts.get(k) or (lambda k=k: _field(topic, k)))().cast("string") for k in KEYS[target]])
    problem = F.when(F.exists(key, lambda k: k.isNull()), F.lit(f"null key ({', '.join(KEYS[target])}) for {target}"))
    if target == "gini":
        problem = F.when(key[0].isNull(), F.lit("unreadable date for gini")).otherwise(problem)
    return F.struct(F.lit(target).alias("target"), key.alias("key"), problem.alias("problem"))


def _claims_of(topic: str) -> Column:
    """What a message of the topic asks for; an unreadable one is a problem of each table it is for."""
    targets = [target for t, _, target in ROUTES if t == topic]
    found = nothing = F.array().cast(f"array<{CLAIM}>")
    for target in (t for t in targets if t in KEYS):
        if target == "node_countries":
            countries = F.map_keys(_field(topic, "countries"))
            own = F.coalesce(F.transform(countries, lambda c: _claim(topic, target, c)), nothing)
        else:
            own = F.array(_claim(topic, target))
        if target in SILENT:
            own = F.filter(own, lambda c: c["problem"].isNotNull())
        found = F.concat(found, own)
    unreadable = F.array(*[F.struct(F.lit(t).alias("target"), F.lit(None).cast("array<string>").alias("key"),
                                    F.lit(f"record does not match the layout of {topic} for table {t}").alias("problem"))
                           for t in targets])
    return F.when(F.col("valid"), found).otherwise(unreadable)


def claims(raw: DataFrame) -> DataFrame:
    """``topic, arrival, partition, offset, target, key, problem`` of all messages, in one pass over the log."""
    found = None
    for topic in sorted({t for t, _, _ in ROUTES}):
        is_topic = F.col("topic") == topic
        found = F.when(is_topic, _claims_of(topic)) if found is None else found.when(is_topic, _claims_of(topic))
    return decode(raw).select("topic", *ORDER, F.inline(found))


def rejected(found: DataFrame) -> DataFrame:
    """The claims with a ``problem``: their own, or an earlier claim to the same key.

    A replayed message repeats its claims; each is listed once.
    """
    order = F.struct(*ORDER)
    valid = found.filter(F.col("problem").isNull())
    first = (valid.groupBy(F.col("target").alias("_target"), F.col("key").alias("_key"))
             .agg(F.min(order).alias("_first"), F.max(order).alias("_last")).filter("_first != _last").drop("_last"))
    text = F.create_map(*[F.lit(x) for t, keys in KEYS.items() for x in (t, f"repeated key ({', '.join(keys)}) in {t}")])
    late = (valid.join(first, (F.col("target") == F.col("_target")) & (F.col("key") == F.col("_key")))
            .filter(order != F.col("_first")).withColumn("problem", text[F.col("target")]).select(*found.columns))
    return found.filter(F.col("problem").isNotNull()).unionByName(late).distinct()


def settled(found: DataFrame) -> DataFrame:
    """The first claim of each key, and all rejected claims with their problem.

    Settling these together with later claims gives what settling all at once would.
    """
    return pick_per_key(found.filter(F.col("problem").isNull()), ["target", "key"]).select(*found.columns).unionByName(rejected(found))


def error_rows(found: DataFrame) -> DataFrame:
    """Rejected claims as rows of the error table."""
    return found.select(F.col("topic").alias("api"), F.col("arrival").alias("ts"), F.col("problem").alias("message"))
