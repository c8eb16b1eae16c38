"""The stored balance history against SQL, in one run and in several."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainlens.operators import ledger as L
from chainlens.plans import chain as C
from chainlens.plans import history as H
from chainlens.session import fresh_subdir

from .reference import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(H.balance_history(spark, base), duck(base), H.BALANCE_HISTORY_SQL)


def test_runs_at_rising_dates_leave_the_table_of_one_run(spark, odd, monkeypatch):
    once, often = fresh_subdir(spark, "once"), fresh_subdir(spark, "often")
    H.extend(spark, odd, once, "2024-05-01 00:00:00")
    for as_of in ("2024-02-20 00:00:00", "2024-04-01 13:00:00", "2024-04-01 15:00:00"):
        H.extend(spark, odd, often, as_of)
    with monkeypatch.context() as patch:
        patch.setattr(H, "mark", lambda *_: (_ for _ in ()).throw(RuntimeError("made-up failure")))
        with pytest.raises(RuntimeError):
            H.extend(spark, odd, often, "2024-05-01 00:00:00")
    assert H.runs(spark, often)[-1] == dt.date(2024, 4, 1) and H.read_history(spark, often).count() > 0
    H.extend(spark, odd, often, "2024-05-01 00:00:00")
    assert sorted(H.read_history(spark, often).collect()) == sorted(H.read_history(spark, once).collect())


def test_daily_balances_of_any_number_of_days_have_one_plan(spark):
    day = lambda d: dt.date(2024, 1, d)
    spans = spark.createDataFrame([("a", day(1), 100, day(4)), ("a", day(4), 70, day(10)), ("b", day(8), 5, day(10))],
                                  "holder string, date date, balance long, next_date date")
    found = {(r.holder, r.date.day): r.balance for r in L.balances_on_days(spans, day(3), day(9)).collect()}
    assert found == {("a", 3): 100, **{("a", d): 70 for d in range(4, 10)}, ("b", 8): 5, ("b", 9): 5}
    plans = [L.balances_on_days(spans, dt.date(y, 1, 1), day(9))._jdf.queryExecution().optimizedPlan().numberedTreeString().count("\n")
             for y in (2024, 1990)]
    assert plans[0] == plans[1]


def test_stored_balances_equal_a_full_run_to_the_last_unit(spark, odd):
    folder = fresh_subdir(spark, "stored")
    for as_of in ("2024-04-10 00:00:00", "2024-04-28 00:00:00", C.DEFAULT_AS_OF, C.DEFAULT_AS_OF):
        H.extend(spark, odd, folder, as_of)
    found = H.daily_balances(spark, folder, "ETH").select("date", F.col("holder").alias("address"), "balance")
    assert sorted(found.collect()) == sorted(C.eth_daily_balances(spark, odd).collect())
    top = H.richest_accounts(spark, folder, "ETH").first()
    full = L.richest_accounts(C.eth_ledger(spark, odd).filter("ts < '2024-05-01'"), C.DEFAULT_AS_OF).first()
    assert (top.holder, top.balance) == (full.account_address, full.balance)
