"""The balance history of every account on both chains, kept as a stored table between runs.

A run reads only the blocks since the last one.  It adds their daily flows to
each account's latest stored balance and writes the spans of days between an
account's active dates: those that have ended, and one open span per account,
which replaces the last run's.  A run counts once its marker exists, so a
failed one leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..operators import ledger as L
from ..operators.wealth import wealth_by_day
from ..session import fresh_subdir
from ..sources.files import children, mark
from . import chain

SPANS = "coin string, holder string, date date, balance decimal(38,0), next_date date"
WEALTH = "coin string, date date, holders bigint, wealth decimal(38,0), gini double"
KEY = ["coin", "holder"]


def daily_flows(spark: SparkSession, base_dir: str, start: dt.date | None, end: dt.date) -> DataFrame:
    """``coin, holder, date, net_flow`` of both chains from ``start`` to before ``end``, in wei and satoshi."""
    time = F.col("block_timestamp")
    inside = time < F.lit(end).cast("timestamp")
    if start is not None:
        inside = inside & (time >= F.lit(start).cast("timestamp"))
    traces, txs, blocks = chain.eth_inputs(spark, base_dir)
    eth = L.eth_ledger(traces.filter(inside), txs.filter(inside), blocks).withColumnRenamed("address", "holder")
    btc = L.btc_ledger(chain.btc_inputs(spark, base_dir).filter(inside)).withColumn("amount", F.col("amount").cast(L.WEI))
    both = eth.withColumn("coin", F.lit("ETH")).unionByName(btc.withColumn("coin", F.lit("BTC")))
    return both.groupBy(*KEY, F.to_date("ts").alias("date")).agg(F.sum("amount").cast(L.WEI).alias("net_flow"))


def runs(spark: SparkSession, folder: str) -> list[dt.date]:
    """The days up to which finished runs have read the chains."""
    return sorted(map(dt.date.fromisoformat, children(spark, f"{folder}/_done")))


def extend(spark: SparkSession, base_dir: str, folder: str, as_of: str) -> None:
    """Add the days since the last run, up to but not including ``as_of``'s date; a repeated run does nothing."""
    today, done = dt.datetime.fromisoformat(as_of).date(), runs(spark, folder)
    if done and done[-1] >= today:
        return
    flows = daily_flows(spark, base_dir, done[-1] if done else None, today)
    if done:
        flows = flows.unionByName(_stored(spark, folder).filter((F.col("run") == F.lit(done[-1])) & F.col("open"))
                                  .select(*KEY, "date", F.col("balance").alias("net_flow")))
    spans = L.balance_spans(flows, KEY)
    (spans.withColumn("open", F.col("next_date").isNull()).write.mode("overwrite").partitionBy("open")
     .parquet(f"{folder}/run={today}"))
    mark(spark, f"{folder}/_done/{today}")


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{SPANS}, run date, open boolean").parquet(folder)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """``coin, holder, date, balance, next_date``: the balance from each active date to before the next one.

    Open spans end on the day of the last run.
    """
    done = runs(spark, folder)
    if not done:
        return spark.createDataFrame([], SPANS)
    ended = ~F.col("open") & F.col("run").isin(done)
    spans = _stored(spark, folder).filter(ended | F.col("open") & (F.col("run") == F.lit(done[-1])))
    return spans.select(*KEY, "date", "balance", F.coalesce("next_date", F.lit(done[-1])).alias("next_date"))


def daily_balances(spark: SparkSession, folder: str, coin: str, days: int = 7) -> DataFrame:
    """``holder, balance, date`` at the end of the ``days`` days before the last run, without reading the chain."""
    last = runs(spark, folder)[-1]
    spans = read_history(spark, folder).filter(F.col("coin") == coin).drop("coin")
    return L.balances_on_days(spans, last - dt.timedelta(days=days), last - dt.timedelta(days=1))


def richest_accounts(spark: SparkSession, folder: str, coin: str, k: int = 1) -> DataFrame:
    """``holder, balance``: the ``k`` largest balances at the last run, ties to the smaller name."""
    latest = daily_balances(spark, folder, coin, days=1)
    return latest.orderBy(F.desc("balance"), "holder").limit(k).select("holder", "balance")


def balance_history(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The history after two runs: one a week before ``as_of``, and one that adds the last week."""
    folder = fresh_subdir(spark, "balances")
    for moment in (dt.datetime.fromisoformat(as_of) - dt.timedelta(days=7), dt.datetime.fromisoformat(as_of)):
        extend(spark, base_dir, folder, moment.isoformat(" "))
    return read_history(spark, folder)


def wealth_history(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Holders, total wealth and Gini of both chains for each day since their first transaction, over all holders."""
    folder = fresh_subdir(spark, "balances")
    extend(spark, base_dir, folder, as_of)
    return stored_wealth(spark, folder)


def stored_wealth(spark: SparkSession, folder: str) -> DataFrame:
    """``coin, date, holders, wealth, gini`` from a stored history, without reading the chains."""
    spans, found = read_history(spark, folder), spark.createDataFrame([], WEALTH)
    for coin, first in spans.groupBy("coin").agg(F.min("date")).collect():
        one = wealth_by_day(spans.filter(F.col("coin") == coin), first, runs(spark, folder)[-1])
        found = found.unionByName(one.withColumn("coin", F.lit(coin)))
    return found


# Reference SQL (DuckDB) of the history at the default as_of.
BALANCE_HISTORY_SQL = f"""
WITH book AS (
    SELECT 'ETH' AS coin, address AS holder, ts, CAST(amount AS HUGEINT) AS amount FROM ({chain.ETH_LEDGER_SQL})
    UNION ALL
    SELECT 'BTC', holder, ts, CAST(amount AS HUGEINT) FROM ({chain.BTC_LEDGER_SQL})),
flows AS (
    SELECT coin, holder, CAST(ts AS DATE) AS date, SUM(amount) AS flow FROM book
    WHERE CAST(ts AS DATE) < DATE '2024-05-01' GROUP BY ALL)
SELECT coin, holder, date, CAST(SUM(flow) OVER w AS DECIMAL(38,0)) AS balance,
       coalesce(lead(date) OVER w, DATE '2024-05-01') AS next_date
FROM flows WINDOW w AS (PARTITION BY coin, holder ORDER BY date)"""


WEALTH_HISTORY_SQL = f"""
WITH spans AS ({BALANCE_HISTORY_SQL}),
days AS (SELECT coin, CAST(unnest(range(MIN(date), DATE '2024-05-01', INTERVAL 1 DAY)) AS DATE) AS date FROM spans GROUP BY coin),
held AS (
    SELECT d.coin, d.date, CAST(balance AS HUGEINT) AS b,
           row_number() OVER (PARTITION BY d.coin, d.date ORDER BY balance DESC) AS r
    FROM days d JOIN spans s ON s.coin = d.coin AND s.date <= d.date AND d.date < s.next_date WHERE balance > 0)
SELECT d.coin, d.date, COUNT(b) AS holders, CAST(coalesce(SUM(b), 0) AS DECIMAL(38,0)) AS wealth,
       1 - 2 * SUM(CAST(b AS DOUBLE) * (r - 0.5)) / (COUNT(b) * SUM(CAST(b AS DOUBLE))) AS gini
FROM days d LEFT JOIN held h ON h.coin = d.coin AND h.date = d.date GROUP BY d.coin, d.date"""
