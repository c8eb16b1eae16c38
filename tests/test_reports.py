"""Delivery report, KPI regression, range reads and token compaction."""

import datetime as dt

import pytest

from chainlens.operators import market as M
from chainlens.operators import monitoring as Mon
from chainlens.plans import compaction as PC
from chainlens.plans import ingest as P
from chainlens.plans import views as V
from chainlens.session import fresh_subdir
from chainlens.sources import warehouse as W

from .reference import assert_same, duck

DAY = dt.datetime(2024, 4, 1)
REPORT_SQL = f"""
WITH decoded AS ({P.DECODE_TOPIC_VALUES_SQL}),
raw AS (SELECT topic, "partition" AS p, "offset" AS o, any_value("timestamp") AS arrival, count(*) AS n
        FROM feed_messages WHERE regexp_matches(topic, '^RAW_', 'i') GROUP BY ALL),
placed AS (SELECT *, lag(o) OVER (PARTITION BY topic, p ORDER BY o) AS previous FROM raw),
joined AS (
  SELECT placed.*, d.valid, s.fetch_interval,
         coalesce(d.valid AND floor(epoch_us(placed.arrival) / 1e6 - epoch_us(d.ts) / 1e6) > s.fetch_interval, false) AS late
  FROM placed LEFT JOIN decoded d ON d.topic = placed.topic AND d.partition = p AND d.offset = o
  LEFT JOIN topic_settings s ON s.topic = placed.topic)
SELECT topic, CAST(arrival AS DATE) AS date, sum(n)::BIGINT AS deliveries, count(*) AS messages,
       (sum(n) - count(*))::BIGINT AS replays, count(*) FILTER (previous < o - 1) AS gaps,
       CASE WHEN count(valid) > 0 THEN count(*) FILTER (NOT valid) END AS invalid,
       CASE WHEN count(valid) > 0 AND count(fetch_interval) > 0 THEN count(*) FILTER (late) END AS late
FROM joined GROUP BY ALL"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delivery_report_equals_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same(V.topic_delivery_report(spark, base), duck(base), REPORT_SQL)


def test_delivery_report_counts_each_gap_on_its_own_date(spark):
    rows = [("RAW_OTHER", 0, o, DAY + dt.timedelta(days=d), "x") for o, d in ((3, 0), (4, 0), (4, 0), (7, 1), (9, 1))]
    feed = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value string")
    settings = spark.createDataFrame([], "topic string, fetch_interval bigint")
    found = {r.date.day: tuple(r)[2:] for r in Mon.delivery_report(feed, settings).collect()}
    assert found == {1: (3, 2, 1, 0, None, None), 2: (2, 2, 0, 2, None, None)}


def test_regression_line_of_a_coin(spark):
    days = [DAY.date() + dt.timedelta(days=i) for i in range(3)]
    prices = spark.createDataFrame([("BTC", d, 10.0 + 2 * i) for i, d in enumerate(days)], "coin string, date date, avg_price double")
    empty = {"sentiment": "ts timestamp, coin string, weighted_score double", "node_totals": "ts timestamp, coin string, num_of_nodes bigint",
             "btc_stats": "ts timestamp, block_time double, difficulty double, estimated_sent double, miners_revenue double, block_size bigint",
             "eth_blocks": "ts timestamp, gas_used double, no_of_transactions bigint", "blocks_with_gas": "ts timestamp, safe_gas_price double"}
    tables = {name: spark.createDataFrame([], schema) for name, schema in empty.items()}
    tables["gini"] = spark.createDataFrame([("BTC", d, float(i)) for i, d in enumerate(days)], "coin string, date date, gini double")
    found = {(r.coin, r.kpi): r for r in M.price_regression(prices, tables).collect()}
    assert len(found) == 14
    line = found["BTC", "gini"]
    assert (line.days, round(line.correlation, 9), round(line.slope, 9), round(line.intercept, 9)) == (3, 1, 2, 10)
    assert tuple(found["ETH", "gini"])[2:] == (0, None, None, None)


def test_range_read_prunes_dates_and_splits_without_loss(spark):
    rows = [(DAY + dt.timedelta(hours=7 * i), i) for i in range(20)]
    warehouse = fresh_subdir(spark, "test-warehouse")
    W.write_version(spark.createDataFrame(rows, "ts timestamp, n int"), warehouse, "t")
    cut = "2024-04-03 12:00:00"
    before, after = (W.read_current(spark, warehouse, "t", *bounds) for bounds in ((None, cut), (cut, None)))
    assert "PartitionFilters: [isnotnull(date" in after._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.n for r in before.union(after).collect()) == list(range(20))
    assert before.count() == sum(t < dt.datetime(2024, 4, 3, 12) for t, _ in rows)
    assert W.read_current(spark, warehouse, "t", cut, cut).isEmpty()


def test_token_metrics_compaction_keeps_one_row_per_bucket(spark, sf001):
    out = PC.token_metrics_compaction(spark, sf001)
    assert out.count() == out.select("ts", "token").distinct().count() < P.ingest_token_metrics(spark, sf001).count()


def test_each_message_is_parsed_once(spark, sf001):
    plan = P.ingest_prices(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
