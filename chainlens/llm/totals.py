"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

ROWS_PER_BUCKET = 100_000
LEAST_BUCKETS = 256


def bucket_count(rows: int) -> int:
    """Buckets that keep each one near ``ROWS_PER_BUCKET`` rows, however large one group is."""
    return max(LEAST_BUCKETS, -(-rows // ROWS_PER_BUCKET))


def with_running_total(df: DataFrame, group: Column, order: Column, value: Column, name: str,
                       rows: int, bucket: Column | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` that come before.

    Each group is cut into buckets, so a group that holds most of the table
    still spreads over many tasks: bucket totals give each bucket its starting
    point, and a window counts on inside the bucket.  By default ``order`` is
    a well-mixed hash of the row and makes the buckets, enough of them for
    ``rows``, the size of the table.  Otherwise ``bucket`` must rise with
    ``order`` and hold few rows each.  ``group`` must not be null.  Rows with
    equal orders and values are interchangeable.
    """
    bucket = F.pmod(order, F.lit(bucket_count(rows))) if bucket is None else bucket
    df = df.select(F.struct("*").alias("row"), group.alias("of"), bucket.alias("bucket"), order.alias("order"), value.alias("value"))
    earlier = Window.partitionBy("all_of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(F.col("of").alias("all_of"), F.col("bucket").alias("at")).agg(F.sum("value").alias("total"))
              .select("all_of", "at", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start")))
    within = Window.partitionBy("of", "bucket").orderBy("order", "value").rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(starts, (F.col("of") == F.col("all_of")) & (F.col("bucket") == F.col("at")))
            .select("row.*", (F.col("start") + F.coalesce(F.sum("value").over(within), F.lit(0))).alias(name)))
