"""Time series that are cut into days, so that a busy one is spread over many tasks.

What a day needs to know of the days before it is carried over from a table
with one row per series and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: The table of each watched topic, with the columns that name a series (or its fixed name).
WATCHED: dict[str, tuple[str, list[str] | str]] = {
    "RAW_G_PRICES": ("prices", ["coin"]),
    "RAW_G_PRICE_VOLA": ("exchange_prices", ["coin", "stock_market"]),
    "RAW_E_BLOCK": ("eth_blocks", "ETH"),
    "RAW_B_BLOCK": ("btc_stats", "BTC"),
    "RAW_E_TOKEN": ("token_metrics", ["token"]),
    "RAW_G_N_PER_TIME": ("node_totals", ["coin"]),
    "RAW_G_RICH_ACC": ("richest_accounts", ["coin"]),
}
NUMERIC = ("int", "bigint", "double", "float", "smallint", "tinyint", "decimal")
SERIES = ["topic", "series", "measure"]


def price_at(moments: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``price``: the coin's latest price at or before each moment's ``ts``, null if there is none.

    ``prices`` has one ``coin, ts, price`` per coin and time; null prices are skipped.
    """
    keys, day = ["coin", "day"], F.to_date("ts").alias("day")
    known = prices.where("price IS NOT NULL").select("coin", "ts", "price", day)
    asked = moments.select("*", day)
    before = Window.partitionBy("coin").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (known.groupBy(*keys).agg(F.max_by("price", "ts").alias("close"))
               .unionByName(asked.select(*keys).distinct(), allowMissingColumns=True)
               .groupBy(*keys).agg(F.max("close").alias("close"))
               .select(*keys, F.last("close", ignorenulls=True).over(before).alias("opening")))
    so_far = Window.partitionBy(*keys).orderBy("ts")
    placed = (known.withColumn("_asked", F.lit(False))
              .unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
              .withColumn("price", F.last("price", ignorenulls=True).over(so_far)).where("_asked"))
    return (placed.join(opening, keys, "left").withColumn("price", F.coalesce("price", "opening"))
            .select(*moments.columns, "price"))


def price_reaction(messages: DataFrame, prices: DataFrame, horizon: int = 86400) -> DataFrame:
    """How a coin's price changed in the ``horizon`` seconds after its messages, per coin and author label.

    A message counts if its coin has a price above zero at that time and is still quoted at the end of the horizon.
    """
    written = messages.groupBy("coin", F.col("ts").alias("written"), "sentiment").agg(F.count("*").alias("n"))
    end = F.timestamp_micros(F.unix_micros("written") + horizon * 1_000_000)
    quoted = prices.where("price IS NOT NULL").groupBy("coin").agg(F.max("ts").alias("last_quote"))
    moments = (written.withColumn("end", end).join(quoted, "coin").where("end <= last_quote")
               .select("coin", "written", "sentiment", "n", F.explode(F.array("written", "end")).alias("ts")))
    ends = price_at(moments, prices).groupBy("coin", "written", "sentiment", "n").agg(
        F.min_by("price", "ts").alias("price"), F.max_by("price", "ts").alias("later"))
    change = F.col("later") / F.col("price") - 1
    return (ends.where("price > 0").withColumn("change", change).groupBy("coin", "sentiment")
            .agg(F.sum("n").alias("messages"), F.sum(F.when(F.col("change") > 0, F.col("n")).otherwise(0)).alias("rises"),
                 (F.sum(F.col("change") * F.col("n")) / F.sum("n")).alias("mean_change")))


def measures(topic: str, table: DataFrame) -> DataFrame:
    """``topic, series, measure, ts, place, value`` of every number in a watched table, without nulls."""
    names = WATCHED[topic][1]
    series = F.lit(names) if isinstance(names, str) else F.concat_ws("/", *names)
    place = F.col("identifier") if "identifier" in table.columns else F.lit(0)
    columns = [c for c, kind in table.dtypes if kind.startswith(NUMERIC) and c != "identifier"]
    wide = table.select(F.lit(topic).alias("topic"), series.alias("series"), "ts", place.cast("bigint").alias("place"),
                        *[F.col(c).cast("double").alias(c) for c in columns])
    return (wide.unpivot(["topic", "series", "ts", "place"], columns, "measure", "value")
            .where("value IS NOT NULL"))


def scores(values: DataFrame) -> DataFrame:
    """Add ``change`` and ``dist``: each value against the one before it, and against all before it.

    ``change`` is the difference.  ``dist`` is the distance from the mean in
    population standard deviations, null if the earlier values are all equal.
    """
    values = values.withColumn("day", F.to_date("ts"))
    v, order = F.col("value"), F.struct("ts", "place")
    daily = values.groupBy(*SERIES, "day").agg(
        F.count("*").alias("n"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count("*")).alias("squares"),
        F.min(v).alias("low"), F.max(v).alias("high"), F.max_by(v, order).alias("close"))
    days = Window.partitionBy(*SERIES).orderBy("day")
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    # Means are taken from the series' first one, which keeps large values with small changes exact.
    off = F.col("mean") - F.col("origin")
    carried = daily.withColumn("origin", F.first("mean").over(days)).select(
        *SERIES, "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n0"), "origin",
        F.sum(F.col("n") * off).over(before).alias("sum0"), F.sum(F.col("squares") + F.col("n") * off * off).over(before).alias("squares0"),
        F.min("low").over(before).alias("low0"), F.max("high").over(before).alias("high0"), F.lag("close").over(days).alias("close0"))
    today = Window.partitionBy(*SERIES, "day").orderBy("ts", "place")
    earlier = today.rowsBetween(Window.unboundedPreceding, -1)
    seen = values.select(
        "*", F.count(v).over(earlier).alias("n1"), F.avg(v).over(earlier).alias("mean1"), F.var_pop(v).over(earlier).alias("var1"),
        F.min(v).over(earlier).alias("low1"), F.max(v).over(earlier).alias("high1"), F.lag(v).over(today).alias("last1"))
    n0, n1, n = F.col("n0"), F.col("n1"), F.col("n0") + F.col("n1")
    mean0 = F.coalesce(F.try_divide("sum0", n0), F.lit(0.0))
    mean1 = F.coalesce(F.col("mean1") - F.col("origin"), F.lit(0.0))
    squares0 = F.coalesce(F.col("squares0") - n0 * mean0 * mean0, F.lit(0.0))
    variance = F.try_divide(squares0 + F.coalesce(n1 * F.col("var1"), F.lit(0.0))
                            + F.try_divide(n0 * n1 * (mean0 - mean1) * (mean0 - mean1), n), n)
    distance = v - F.col("origin") - F.try_divide(n0 * mean0 + n1 * mean1, n)
    varied = F.least("low0", "low1") < F.greatest("high0", "high1")
    return seen.join(carried, [*SERIES, "day"]).select(
        *SERIES, "ts", "value", (v - F.coalesce("last1", "close0")).alias("change"),
        F.when(varied & (variance > 0), F.try_divide(distance, F.sqrt(variance))).alias("dist"))


def alerts(tables: dict[str, DataFrame], topic_settings: DataFrame) -> DataFrame:
    """Values that leave their topic's thresholds; ``tables`` has the stored table of each watched topic.

    The topic's notification type says what is held against the bounds:
    ``CHANGE`` or ``DIST``.  A null bound doesn't limit.
    """
    found = None
    for topic, table in tables.items():
        values = measures(topic, table)
        found = values if found is None else found.unionByName(values)
    limits = F.broadcast(topic_settings.where(F.col("notification_type").isin("CHANGE", "DIST"))
                         .select("topic", "notification_type", "notification_lower", "notification_upper"))
    score = F.when(F.col("notification_type") == "CHANGE", F.col("change")).otherwise(F.col("dist"))
    watched = found.join(limits.select("topic"), "topic", "left_semi")
    return (scores(watched).join(limits, "topic").withColumn("score", score)
            .where("score < notification_lower OR score > notification_upper")
            .select(*SERIES, "ts", "value", "score"))
