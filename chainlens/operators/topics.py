"""Raw topic envelopes: subscription filter, routing and record decoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json_shape as J
from ..functions.timefns import epoch_seconds_to_ts, in_time_range
from ..schemas import (HEALTH_TOPIC, RAW_TOPIC_PATTERN, ROUTED_TOPICS, ROUTES, TOPIC_FIELDS,
                       UNTIMED_TOPICS)

IDENTITY = ["topic", "partition", "offset"]
ORDER = ["arrival", "partition", "offset"]


def read_raw_topics(feed: DataFrame) -> DataFrame:
    """Envelopes of every topic whose name starts with RAW_ in any case, once each.

    A replayed delivery repeats (topic, partition, offset) and its whole
    content, so one copy of each envelope is kept; the hash aggregation
    combines copies map-side before the shuffle.
    """
    raw = feed.filter(F.col("topic").rlike("(?i)" + RAW_TOPIC_PATTERN))
    return raw.select("topic", "partition", "offset", "timestamp", "value").distinct()


def routes_frame(spark: SparkSession) -> DataFrame:
    """The fixed route table (topic, layer, target)."""
    return spark.createDataFrame(ROUTES, "topic string, layer string, target string")


def route_topics(raw: DataFrame) -> DataFrame:
    """One row per message and target table, by exact topic name.

    The route table is a fixed list of seventeen rows, so broadcasting it is
    bounded whatever the stream's size.
    """
    routes = F.broadcast(routes_frame(raw.sparkSession))
    return raw.join(routes, "topic").select("topic", "partition", "offset", "layer", "target")


def _valid_expr(v: Column, topic: str) -> Column:
    """True when the record has its topic's JSON shape and, if timed, a time that can be stored."""
    if topic == HEALTH_TOPIC:
        cond = J.is_text(v)
    else:
        cond = J.is_object(v)
        for field, _, kind in TOPIC_FIELDS[topic]:
            cond = cond & J.has_kind(v, field, kind)
        if topic not in UNTIMED_TOPICS:
            time = F.try_variant_get(v, "$.timestamp", "double")
            cond = cond & F.coalesce(in_time_range(time), F.lit(True))
    return F.coalesce(cond, F.lit(False))


def _ts_expr(v: Column, topic: str) -> Column:
    """Record time: the value's epoch seconds cut to the second, else arrival."""
    if topic == HEALTH_TOPIC:
        ts = F.col("arrival")
    elif topic in UNTIMED_TOPICS:
        ts = F.lit(None).cast("timestamp")
    else:
        record_time = epoch_seconds_to_ts(F.try_variant_get(v, "$.timestamp", "decimal(38,9)"))
        ts = F.coalesce(record_time, F.date_trunc("second", F.col("arrival")))
    return F.when(F.col("valid"), ts)


def _parsed(raw: DataFrame) -> DataFrame:
    return J.with_parsed(raw, "value").select(
        "topic", "partition", "offset", F.col("timestamp").alias("arrival"), "v")


def decode_topic(raw: DataFrame, topic: str) -> DataFrame:
    """Parse one topic's messages by its layout.

    Output: topic, partition, offset, arrival, ts, valid and the parsed record
    ``v`` (a VARIANT) for typed access by the table writers.
    """
    parsed = _parsed(raw.filter(F.col("topic") == topic))
    with_valid = parsed.withColumn("valid", _valid_expr(F.col("v"), topic))
    return with_valid.withColumn("ts", _ts_expr(F.col("v"), topic)).select(
        "topic", "partition", "offset", "arrival", "ts", "valid", "v")


def decode(raw: DataFrame) -> DataFrame:
    """All routed messages decoded, each by its own topic's layout, in one pass over the log."""
    parsed = _parsed(raw.filter(F.col("topic").isin(*ROUTED_TOPICS)))
    v = F.col("v")
    valid = ts = None
    for topic in ROUTED_TOPICS:
        is_topic = F.col("topic") == topic
        valid = F.when(is_topic, _valid_expr(v, topic)) if valid is None else valid.when(
            is_topic, _valid_expr(v, topic))
        ts = F.when(is_topic, _ts_expr(v, topic)) if ts is None else ts.when(is_topic, _ts_expr(v, topic))
    with_valid = parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return with_valid.withColumn("ts", ts).select("topic", "partition", "offset", "arrival", "ts", "valid", "v")


def decode_topic_values(decoded: DataFrame) -> DataFrame:
    return decoded.select("topic", "partition", "offset", "arrival", "ts", "valid")


def records(raw: DataFrame, topic: str) -> DataFrame:
    """Valid records of one topic as typed columns, with arrival order columns."""
    fields = TOPIC_FIELDS.get(topic, [])
    cols = [F.try_variant_get(F.col("v"), "$." + field, J.SPARK_TYPE[kind]).alias(column)
            for field, column, kind in fields if column != "timestamp"]
    return (decode_topic(raw, topic).filter(F.col("valid"))
            .select("topic", "partition", "offset", "arrival", "ts", *cols))
