"""Wealth concentration over all holders on every day of a history."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import shared_dir
from .ledger import WEI

#: Cells of the table of balances and days that a task holds at a time.
BLOCK_CELLS = 1 << 20


def wealth_by_day(spans: DataFrame, first: date, today: date) -> DataFrame:
    """``date, holders, wealth, gini`` of one coin for each day from ``first`` to before ``today``.

    ``spans`` has ``date, balance, next_date``: a holder's balance from one date
    to before the next.  Balances above zero count.  A span is read as a holder
    who joins and later leaves those with the same balance, so the work follows
    the changes and the different balances, not holders times days.
    """
    shared_dir(spans.sparkSession)
    moves = (spans.where("balance > 0")
             .select("balance", F.inline(F.array(F.struct("date", F.lit(1).alias("change")),
                                                 F.struct(F.col("next_date").alias("date"), F.lit(-1).alias("change")))))
             .where(F.col("date") < F.lit(today)).groupBy("balance", "date").agg(F.sum("change").alias("change"))
             .where("change != 0").checkpoint())
    so_far = Window.partitionBy(F.lit(0)).orderBy("date")
    calendar = spans.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.date_sub(F.lit(today), 1))).alias("date"))
    totals = moves.groupBy("date").agg(F.sum("change").alias("joined"),
                                       F.sum((F.col("balance") * F.col("change")).cast(WEI)).alias("gained"))
    sums = [F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("joined", "gained")]
    days = calendar.join(totals, "date", "left").select("date", sums[0].alias("holders"), sums[1].cast(WEI).alias("wealth"))
    return days.join(_gini(moves, first, (today - first).days), "date", "left")


def _gini(moves: DataFrame, first: date, days: int) -> DataFrame:
    """``date, gini`` = 1 - 2 * sum(b * (r - 0.5)) / (n * sum(b)), r ranking the balances b in descending order.

    Each task ranks a range of balances on all days; a day's holders in the
    tasks before it are added afterwards, from one row per task and day.
    """

    def ranked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, n, wealth, weighted = None, np.zeros(days), np.zeros(days), np.zeros(days)
        size = max(1, BLOCK_CELLS // days)
        for frame in frames:
            for start in range(0, len(frame), size):
                block = frame.iloc[start:start + size]
                task = block["task"].iloc[0]
                held = np.zeros((len(block), days))
                held[np.repeat(np.arange(len(block)), block["day"].map(len)), np.concatenate(block["day"].tolist())] = \
                    np.concatenate(block["change"].tolist())
                held = held.cumsum(axis=1)
                owned = held * block["balance"].to_numpy()[:, None]
                weighted += (owned * (n + held.cumsum(axis=0) - held / 2)).sum(axis=0)
                n += held.sum(axis=0)
                wealth += owned.sum(axis=0)
        if task is not None:
            yield pd.DataFrame({"task": task, "day": np.arange(days), "n": n, "wealth": wealth, "weighted": weighted})

    by_balance = (moves.repartitionByRange(F.desc("balance")).groupBy("balance")
                  .agg(F.collect_list(F.struct(F.datediff("date", F.lit(first)).alias("day"), "change")).alias("moves"))
                  .sortWithinPartitions(F.desc("balance"))
                  .select(F.spark_partition_id().alias("task"), F.col("balance").cast("double").alias("balance"),
                          F.col("moves.day").alias("day"), F.col("moves.change").alias("change")))
    richer = Window.partitionBy("day").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = (by_balance.mapInPandas(ranked, "task int, day int, n double, wealth double, weighted double")
             .withColumn("weighted", F.col("weighted") + F.coalesce(F.sum("n").over(richer), F.lit(0.0)) * F.col("wealth")))
    ratio = F.try_divide(2 * F.sum("weighted"), F.sum("n") * F.sum("wealth"))
    return (parts.groupBy("day").agg((1 - ratio).alias("gini"))
            .select(F.date_add(F.lit(first), F.col("day")).alias("date"),
                    F.when(F.col("gini").isNotNull(), F.greatest("gini", F.lit(0.0))).alias("gini")))
