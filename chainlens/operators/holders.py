"""Holder selection, ranking and the Gini coefficient per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.hashing import sample_fraction
from ..session import shared_dir

#: Bits of a generated row id that count the rows of one task.
TASK_BITS = 33


def large_holders(balances: DataFrame, account: str, min_share: float = 1e-4) -> DataFrame:
    """Accounts holding at least ``min_share`` of the day's total balance.

    The total includes negative balances; shares are computed in double from
    the exact sums, and a zero total keeps nobody.  The per-day totals form a
    table with one row per calendar day of the window, so it is broadcast.
    """
    supply = balances.groupBy("date").agg(F.sum("balance").alias("supply"))
    share = F.try_divide(F.col("balance").cast("double"), F.col("supply").cast("double"))
    joined = balances.join(F.broadcast(supply), "date").withColumn("share", share)
    return joined.filter(F.col("share") >= min_share).select("date", account, "balance", "share")


def sampled_holders(balances: DataFrame, account: str, floor: float = 1.0,
                    target: int = 10000) -> DataFrame:
    """Holders above ``floor`` kept by a hash sample of about ``target`` per day."""
    above = balances.filter(F.col("balance") > floor)
    counts = above.groupBy("date").agg(F.count(F.lit(1)).alias("m"))
    keep = sample_fraction(F.col(account)) <= F.lit(float(target)) / F.col("m").cast("double")
    return above.join(F.broadcast(counts), "date").filter(keep).select("date", account, "balance")


def numbered_chunks(df: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Rows range-partitioned by (group, order), with their chunk (one per task) and place in it.

    The range exchange spreads one large group over many tasks (adaptive
    execution may merge neighbouring ranges, which keeps them in order).  Row
    ids rise within a task's sorted rows; the result is checkpointed to the
    shared folder so they stay fixed for the prefix-offset step.
    """
    shared_dir(df.sparkSession)
    ordered = df.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    place = F.col("_id").bitwiseAND(F.lit((1 << TASK_BITS) - 1))
    return (ordered.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
            .select("*", F.shiftright("_id", TASK_BITS).alias("_chunk"), place.alias("_place")).drop("_id"))


def with_offsets(chunks: DataFrame, group: str) -> DataFrame:
    """Add ``_offset``: what to add to a row's place in its chunk to get its number in the group, from 1.

    ``chunks`` has a row for each group and chunk, with their number of rows
    ``_n`` and the first one's place ``_first``: at most chunks + groups rows.
    """
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return chunks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1)


def rank_in_groups(df: DataFrame, group: str, order: list[Column], rank_col: str) -> DataFrame:
    """Row number within each group by ``order`` (which must make rows unique)."""
    numbered = numbered_chunks(df, group, order)
    chunks = numbered.groupBy(group, "_chunk").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    offsets = F.broadcast(with_offsets(chunks, group).select(group, "_chunk", "_offset"))
    return (numbered.join(offsets, [group, "_chunk"]).withColumn(rank_col, F.col("_offset") + F.col("_place"))
            .drop("_chunk", "_place", "_offset"))


def rank_holders(holders: DataFrame, account: str) -> DataFrame:
    """Holders numbered per day from the largest balance down, ties by account text."""
    return rank_in_groups(holders, "date", [F.desc("balance"), F.asc(account)], "holder_rank")


def gini_by_day(holders: DataFrame, account: str, coin: str) -> DataFrame:
    """Gini per day: 1 - 2 * sum(b * (r - 0.5)) / (n * sum(b)), r ranking b descending.

    Computed from per-chunk sums of the distributed ranking, so no day's
    holders are gathered in one task.  Days with no holders, or whose
    balances sum to zero or less, give no row.
    """
    numbered = numbered_chunks(holders, "date", [F.desc("balance"), F.asc(account)])
    b = F.col("balance").cast("double")
    chunk = with_offsets(numbered.groupBy("date", "_chunk").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"), F.sum(b).alias("_sb"),
        F.sum(b * F.col("_place")).alias("_sbl")), "date")
    day = chunk.groupBy("date").agg(
        F.sum("_n").alias("n"), F.sum("_sb").alias("sb"),
        F.sum(F.col("_sbl") + F.col("_offset") * F.col("_sb") - 0.5 * F.col("_sb")).alias("sbr"))
    gini = F.lit(1.0) - F.lit(2.0) * F.col("sbr") / (F.col("n") * F.col("sb"))
    return (day.filter((F.col("n") > 0) & (F.col("sb") > 0))
            .select("date", F.lit(coin).alias("coin"), gini.alias("gini")).orderBy("date"))
