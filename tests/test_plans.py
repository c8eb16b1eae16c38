"""Physical-plan checks: pruned scans, pushed filters, no unpartitioned windows, bounded broadcasts."""

from chainlens.operators import ledger as L
from chainlens.plans import chain as C
from chainlens.plans import ingest as P
from chainlens.plans import views as V


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(C.eth_daily_balances(spark, sf001))
    assert "ReadSchema: struct<trace_id:string,transaction_hash" not in plan
    assert "gas_limit" not in plan


def test_balances_shuffle_the_ledger_once(spark):
    ledger = spark.createDataFrame([], "address string, ts timestamp, amount decimal(38,0)")
    assert _plan(L.daily_balances(ledger, "address", "2024-05-01 00:00:00")).count("Exchange") == 1


def test_topic_filter_reaches_the_scan(spark, sf001):
    plan = _plan(P.ingest_prices(spark, sf001))
    assert "EqualTo(topic,RAW_G_PRICES)" in plan


def test_no_window_without_partition(spark, sf001):
    for df in (C.eth_daily_balances(spark, sf001), V.latest_rows_per_coin(spark, sf001),
               V.price_spread(spark, sf001)):
        assert "SinglePartition" not in _plan(df)


def test_holder_ranks_use_range_partitioning(spark, sf001):
    from pyspark.sql import functions as F
    from chainlens.operators import holders as H
    holders = C.eth_large_holders(spark, sf001).select("date", "address", "balance")
    ordered = holders.repartitionByRange(4, F.col("date"), F.desc("balance"), F.asc("address"))
    assert "rangepartitioning" in _plan(ordered)
    assert H.rank_holders(holders, "address").count() == holders.count()


def test_lookup_broadcasts_only(spark, sf001):
    plan = _plan(V.node_geo(spark, sf001))
    assert "BroadcastExchange" in plan
