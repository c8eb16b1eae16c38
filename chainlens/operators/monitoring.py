"""Pipeline health: latest arrivals, freshness against fetch intervals, heartbeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefns import as_of_ts
from ..schemas import RAW_TOPIC_PATTERN, ROUTED_TOPICS
from .topics import decode


def whole_seconds_between(earlier: Column, as_of: str) -> Column:
    """Seconds from ``earlier`` to the reference time, fractions dropped."""
    micros = F.unix_micros(as_of_ts(as_of)) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(1000000))


def last_arrivals(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per label with the latest time of its table (null when empty).

    A date column is read as midnight UTC.  Each table is reduced by a global
    max aggregation, so only one row per table crosses the shuffle.
    """
    out = None
    for label, (df, col) in tables.items():
        t = F.col(col)
        if dict(df.dtypes)[col] == "date":
            t = F.to_timestamp(t)
        row = df.agg(F.max(t).cast("timestamp").alias("last_arrival")).select(
            F.lit(label).alias("topic"), "last_arrival")
        out = row if out is None else out.unionByName(row)
    return out


def last_claims(claims: DataFrame, labels: list[tuple[str, str]]) -> DataFrame:
    """One row per (label, table) with the latest time that begins a valid claim's key (null when none does)."""
    first = F.element_at("key", 1)
    time = F.coalesce(F.timestamp_micros(first.try_cast("bigint")), first.try_cast("timestamp"))
    latest = (claims.filter(F.col("problem").isNull() & F.col("target").isin([table for _, table in labels]))
              .groupBy("target").agg(F.max(time).alias("last_arrival")))
    return (claims.sparkSession.createDataFrame(labels, "topic string, target string").join(latest, "target", "left")
            .select("topic", "last_arrival"))


def data_freshness(arrivals: DataFrame, topic_settings: DataFrame, as_of: str) -> DataFrame:
    """'late' when the newest row is older than the topic's fetch interval, else 'on-time'."""
    settings = F.broadcast(topic_settings.select("topic", "fetch_interval"))
    age = whole_seconds_between(F.col("last_arrival"), as_of)
    status = F.when(age > F.col("fetch_interval"), "late").otherwise("on-time")
    return arrivals.join(settings, "topic").select("topic", "last_arrival", status.alias("status"))


def setting_seconds(app_settings: DataFrame, name: str) -> DataFrame:
    """One row holding a setting read as whole seconds (null if missing or unreadable)."""
    return (app_settings.filter(F.col("name") == name)
            .agg(F.max(F.col("value").try_cast("bigint")).alias("limit_seconds")))


def health_status(heartbeats: DataFrame, app_settings: DataFrame, as_of: str,
                  setting: str = "health_ping_interval") -> DataFrame:
    """'down' when a producer's last ping is older than the ping interval, else 'up'."""
    limit = setting_seconds(app_settings, setting)
    age = whole_seconds_between(F.col("last_ping"), as_of)
    status = F.when(age > F.col("limit_seconds"), "down").otherwise("up")
    return heartbeats.crossJoin(F.broadcast(limit)).select("api", "last_ping", status.alias("status"))


def topics_needing_rollup(topic_settings: DataFrame) -> DataFrame:
    """Topics whose aggregation interval differs from their fetch interval."""
    return topic_settings.filter(F.col("aggregation_interval") != F.col("fetch_interval")).select(
        "topic", "aggregation_interval", "fetch_interval")


def delivery_report(feed: DataFrame, topic_settings: DataFrame) -> DataFrame:
    """Per topic and arrival date: deliveries, messages, replays, gaps, invalid and late messages.

    A gap is a message whose partition holds a lower offset but not the one
    just below.  Each delivery also announces itself to the next offset, so one
    grouping by offset removes replays and finds missing predecessors; texts
    are decoded before it and don't cross the network.  ``invalid`` and
    ``late`` are null for topics without a record layout, ``late`` also
    without a fetch interval.
    """
    raw = feed.where(F.col("topic").rlike("(?i)" + RAW_TOPIC_PATTERN))
    other = raw.where(~F.col("topic").isin(*ROUTED_TOPICS)).select(
        "topic", "partition", "offset", F.col("timestamp").alias("arrival"),
        F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("boolean").alias("valid"))
    deliveries = decode(raw).drop("v").unionByName(other)
    places = F.array(F.struct(F.col("offset").alias("at"), F.lit(True).alias("own")),
                     F.struct((F.col("offset") + 1).alias("at"), F.lit(False).alias("own")))
    own = F.col("own")
    messages = (deliveries.select("*", F.inline(places)).groupBy("topic", "partition", "at").agg(
        F.count_if(own).alias("n"), F.count_if(~own).alias("before"),
        *[F.max(F.when(own, F.col(c))).alias(c) for c in ("arrival", "ts", "valid")]).where("n > 0"))
    limits = topic_settings.groupBy("topic").agg(F.max("fetch_interval").alias("interval"))
    delay = (F.unix_micros("arrival") - F.unix_micros("ts")) / 1_000_000
    late = F.when(F.col("valid").isNotNull() & F.col("interval").isNotNull(),
                  F.coalesce(F.col("valid") & (F.floor(delay) > F.col("interval")), F.lit(False)).cast("int"))
    daily = (messages.join(F.broadcast(limits), "topic", "left")
             .groupBy("topic", "partition", F.to_date("arrival").alias("date")).agg(
                 F.sum("n").alias("deliveries"), F.count("*").alias("messages"), F.count_if(F.col("before") == 0).alias("starts"),
                 F.min("at").alias("low"), F.sum((~F.col("valid")).cast("int")).alias("invalid"), F.sum(late).alias("late")))
    first = F.min("low").over(Window.partitionBy("topic", "partition"))
    return (daily.withColumn("gaps", F.col("starts") - (F.col("low") == first).cast("int"))
            .groupBy("topic", "date").agg(*[F.sum(c).alias(c) for c in ("deliveries", "messages", "gaps", "invalid", "late")])
            .select("topic", "date", "deliveries", "messages", (F.col("deliveries") - F.col("messages")).alias("replays"),
                    "gaps", "invalid", "late"))
