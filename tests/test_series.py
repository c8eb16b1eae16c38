"""Price reactions, alerts, owner wealth and wealth history against SQL and plain versions."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest

from chainlens.operators import owners as O
from chainlens.operators import series as S
from chainlens.operators.wealth import wealth_by_day
from chainlens.plans import chain as C
from chainlens.plans import history as H
from chainlens.plans import views as V

from .reference import assert_same, duck

START = dt.datetime(2024, 1, 1)


def hours(h: float) -> dt.datetime:
    return START + dt.timedelta(hours=h)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [(V.sentiment_price_reaction, V.SENTIMENT_PRICE_REACTION_SQL), (V.kpi_alerts, V.KPI_ALERTS_SQL),
                                      (H.wealth_history, H.WEALTH_HISTORY_SQL)])
def test_jobs_match_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base), sql)


def test_a_reaction_needs_prices_at_both_ends(spark):
    prices = spark.createDataFrame([("A", hours(0), 100.0), ("A", hours(20), 110.0), ("A", hours(30), 90.0), ("A", hours(40), None),
                                    ("B", hours(0), 0.0), ("B", hours(90), 5.0)], "coin string, ts timestamp, price double")
    messages = spark.createDataFrame([("A", hours(1), 1), ("A", hours(1), 1), ("A", hours(7), 1), ("A", hours(6), None), ("B", hours(1), 1),
                                      ("C", hours(1), 1), (None, hours(1), 1)], "coin string, ts timestamp, sentiment int")
    found = {r.sentiment: (r.coin, r.messages, r.rises, round(r.mean_change, 9)) for r in S.price_reaction(messages, prices).collect()}
    assert found == {1: ("A", 2, 2, 0.1), None: ("A", 1, 0, -0.1)}


def test_distances_carry_over_days(spark):
    rng, rows, expected = random.Random(5), [], []
    for series, base in (("steady", 7e9), ("equal", 3.0)):
        values = [base + (rng.randint(0, 9) if series == "steady" else 0) for _ in range(80)]
        for i, v in enumerate(values):
            rows.append(("t", series, "m", hours(5 * (i // 2)), i % 2, v))
            varied = i and len(set(values[:i])) > 1
            expected.append((series, i, v - values[i - 1] if i else None,
                             (v - statistics.fmean(values[:i])) / statistics.pstdev(values[:i]) if varied else None))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "topic string, series string, measure string, ts timestamp, place long, value double")
    found = S.scores(df).collect()
    near = lambda x: None if x is None else round(x, 4)
    key = lambda r: tuple(map(str, r))
    assert sorted([(r.series, r.change, near(r.dist)) for r in found], key=key) == \
        sorted([(s, c, near(d)) for s, _, c, d in expected], key=key)


def test_gini_of_known_days(spark):
    day = lambda d: dt.date(2024, 1, d)
    spans = spark.createDataFrame(
        [(day(a), Decimal(b), day(c)) for a, b, c in [(2, 1, 3), (2, 2, 3), (2, 3, 3), (2, 4, 3), (3, 5, 6), (3, 5, 6), (3, 5, 6),
                                                      (4, 10**30, 5), (1, -4, 6), (2, 0, 4)]],
        "date date, balance decimal(38,0), next_date date")
    found = {r.date.day: (r.holders, int(r.wealth), None if r.gini is None else round(r.gini, 12))
             for r in wealth_by_day(spans, day(1), day(6)).collect()}
    assert found == {1: (0, 0, None), 2: (4, 10, 0.25), 3: (3, 15, 0.0), 4: (4, 10**30 + 15, 0.75), 5: (3, 15, 0.0)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_owners_match_a_plain_union_find(spark, request, folder):
    base = request.getfixturevalue(folder)
    txs, root, balance = C.btc_inputs(spark, base).where(f"block_timestamp <= '{C.DEFAULT_AS_OF}'").collect(), {}, {}

    def top(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for tx in txs:
        for sign, entries in ((1, tx.outputs), (-1, tx.inputs)):
            names = [(",".join(e.addresses), e.value) for e in entries or [] if e.addresses]
            for name, value in names:
                balance[name] = balance.get(name, 0) + sign * value
                if sign < 0:
                    low, high = sorted((top(names[0][0]), top(name)))
                    root[high] = low
    expected = {}
    for name, value in balance.items():
        holders, total = expected.get(top(name), (0, 0))
        expected[top(name)] = holders + 1, total + value
    assert {r.owner: (r.holders, r.balance) for r in C.btc_owner_wealth(spark, base).collect()} == expected


def test_owners_link_over_transactions(spark):
    # Made-up holders; "a,b" is a joint holder that isn't linked to "a" or "b" by its name.
    entry = lambda *names: (list(names), 1)
    txs = spark.createDataFrame([([entry("c"), entry("b")],), ([entry("b"), entry("a"), entry("a")],), ([entry("a", "b"), entry(), (None, 2)],),
                                 ([],), (None,)], "inputs array<struct<addresses: array<string>, value: bigint>>")
    balances = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("a,b", 4)], "holder string, balance long")
    found = O.owner_wealth(O.holder_owners(balances, O.spending_links(txs))).collect()
    assert {tuple(r) for r in found} == {("a", 3, 6), ("a,b", 1, 4)}


def test_empty_tables_give_no_rows(spark):
    empty = lambda schema: spark.createDataFrame([], schema)
    prices = empty("coin string, ts timestamp, price double")
    assert S.price_reaction(empty("coin string, ts timestamp, sentiment int"), prices).count() == 0
    settings = empty("topic string, notification_type string, notification_lower double, notification_upper double")
    assert S.alerts({"RAW_G_PRICES": prices}, settings).count() == 0
    txs = empty("inputs array<struct<addresses: array<string>, value: bigint>>")
    assert O.holder_owners(empty("holder string, balance long"), O.spending_links(txs)).count() == 0
    day = dt.date(2024, 1, 1)
    found = wealth_by_day(empty("date date, balance decimal(38,0), next_date date"), day, day + dt.timedelta(days=2)).collect()
    assert [(r.holders, r.wealth, r.gini) for r in found] == [(0, 0, None)] * 2
