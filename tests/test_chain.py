import datetime as dt
import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainlens.operators import holders as H
from chainlens.operators import ledger as L
from chainlens.plans import chain as C

from .reference import assert_same, duck

CHAIN_QUERIES = ["eth_ledger", "btc_ledger", "miner_fees", "eth_daily_net_flow", "btc_daily_net_flow",
                 "eth_daily_balances", "btc_daily_balances", "eth_large_holders", "eth_holder_ranks",
                 "eth_gini_daily", "btc_sampled_holders", "btc_gini_daily", "richest_eth_account", "richest_btc_holder"]


@pytest.mark.parametrize("name", CHAIN_QUERIES)
def test_chain_query_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(C, name)(spark, sf001), duck(sf001), getattr(C, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["eth_ledger", "btc_ledger", "eth_daily_balances", "eth_gini_daily"])
def test_chain_query_on_odd_rows(spark, odd, name):
    assert_same(getattr(C, name)(spark, odd), duck(odd), getattr(C, name.upper() + "_SQL"))


def _ledger(spark):
    # Made-up ledger: mint 100 to A on 1 Jan; on 5 Jan A pays B 30 and a fee of 2 to M;
    # on 8 Jan B pays C 10.
    rows = [("A", "2024-01-01 10:00:00", 100), ("A", "2024-01-05 10:00:00", -30),
            ("B", "2024-01-05 10:00:00", 30), ("A", "2024-01-05 10:00:00", -2),
            ("M", "2024-01-05 10:00:00", 2), ("B", "2024-01-08 10:00:00", -10),
            ("C", "2024-01-08 10:00:00", 10)]
    df = spark.createDataFrame(rows, "address string, ts string, amount bigint")
    return df.select("address", F.to_timestamp("ts").alias("ts"),
                     F.col("amount").cast("decimal(38,0)").alias("amount"))


def test_worked_gini_example(spark):
    bal = L.daily_balances(_ledger(spark), "address", "2024-01-10 00:00:00")
    holders = H.large_holders(bal, "address").select("date", "address", "balance")
    got = {r.date: round(r.gini, 2) for r in H.gini_by_day(holders, "address", "ETH").collect()}
    expected = {dt.date(2024, 1, d): g for d, g in
                [(3, 0.0), (4, 0.0), (5, 0.44), (6, 0.44), (7, 0.44), (8, 0.52), (9, 0.52)]}
    assert got == expected


def test_daily_balances_carry_and_window(spark):
    bal = {(r.date, r.address): int(r.balance) for r in
           L.daily_balances(_ledger(spark), "address", "2024-01-10 00:00:00").collect()}
    assert bal[(dt.date(2024, 1, 3), "A")] == 100
    assert (dt.date(2024, 1, 4), "B") not in bal
    assert bal[(dt.date(2024, 1, 9), "B")] == 20
    assert all(d <= dt.date(2024, 1, 9) and d >= dt.date(2024, 1, 3) for d, _ in bal)


def test_richest_account_example(spark):
    top = L.richest_accounts(_ledger(spark), "2024-01-10 00:00:00").collect()
    assert [(r.account_address, int(r.balance)) for r in top] == [("A", 68)]


def test_share_threshold_drops_tiny_holder(spark):
    bal = spark.createDataFrame([(dt.date(2024, 1, 1), "x", 2), (dt.date(2024, 1, 1), "y", 19999)],
                                "date date, address string, balance bigint").withColumn(
        "balance", F.col("balance").cast("decimal(38,0)"))
    kept = [r.address for r in H.large_holders(bal, "address").collect()]
    assert kept == ["y"]


def test_zero_supply_keeps_none(spark):
    bal = spark.createDataFrame([(dt.date(2024, 1, 1), "x", 5), (dt.date(2024, 1, 1), "y", -5)],
                                "date date, address string, balance bigint")
    assert H.large_holders(bal, "address").count() == 0


def _gini(spark, balances):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), f"a{i}", float(b)) for i, b in enumerate(balances)],
                               "date date, address string, balance double")
    return H.gini_by_day(df, "address", "X").collect()[0].gini


def test_gini_of_one_to_four(spark):
    assert _gini(spark, [1, 2, 3, 4]) == pytest.approx(0.25)


def test_gini_single_and_equal_holders(spark):
    assert _gini(spark, [7]) == pytest.approx(0.0)
    assert _gini(spark, [3, 3, 3]) == pytest.approx(0.0)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=10 ** 6), min_size=1, max_size=40),
       st.integers(min_value=2, max_value=1000))
def test_gini_range_scale_and_mean_difference_form(spark, balances, factor):
    g = _gini(spark, balances)
    n, total = len(balances), sum(balances)
    mad = sum(abs(a - b) for a in balances for b in balances) / (2 * n * total)
    assert 0 <= g < 1
    assert g == pytest.approx(mad, abs=1e-9)
    assert _gini(spark, [b * factor for b in balances]) == pytest.approx(g, abs=1e-9)


def test_rank_spans_chunks_without_gaps(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("g"), F.col("id").alias("k"), (F.col("id") % 97).alias("b"))
    ranked = H.rank_in_groups(df, "g", [F.desc("b"), F.asc("k")], "r").toPandas()
    for _, part in ranked.groupby("g"):
        expected = part.sort_values(["b", "k"], ascending=[False, True])["r"].tolist()
        assert expected == list(range(1, len(part) + 1))


def test_btc_holder_keeps_address_order(spark):
    # Made-up transaction with two outputs of the same addresses in two orders and an empty list.
    tx = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), [], [(["a", "b"], 5), (["b", "a"], 7), ([], 1)])],
        "block_timestamp timestamp, inputs array<struct<addresses: array<string>, value: bigint>>, "
        "outputs array<struct<addresses: array<string>, value: bigint>>")
    got = sorted((r.holder, r.amount) for r in L.btc_ledger(tx).collect())
    assert got == [("a,b", 5), ("b,a", 7)]


def test_eth_ledger_sums_to_mints_minus_burns(spark, sf001):
    from chainlens.sources.tables import read_table
    total = C.eth_ledger(spark, sf001).agg(F.sum("amount")).first()[0]
    traces = L.valid_traces(L.unique_traces(read_table(spark, sf001, "chain_traces")))
    minted = traces.filter(F.col("from_address").isNull() & F.col("to_address").isNotNull()).agg(
        F.sum("value")).first()[0] or decimal.Decimal(0)
    burned = traces.filter(F.col("to_address").isNull() & F.col("from_address").isNotNull()).agg(
        F.sum("value")).first()[0] or decimal.Decimal(0)
    assert total == minted - burned
