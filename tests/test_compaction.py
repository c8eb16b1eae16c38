import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainlens.operators import compaction as C
from chainlens.plans import compaction as PC
from chainlens.session import fresh_subdir
from chainlens.sources import warehouse as W
from chainlens.sources.files import children

AS_OF = "2024-05-01 00:00:00"
BASE = dt.datetime(2024, 5, 1)


def settings(spark, interval=300, delay="86400", topic="RAW_E_BLOCK"):
    topics = spark.createDataFrame([(topic, interval, 5)], "topic string, aggregation_interval bigint, fetch_interval bigint")
    app = spark.createDataFrame([("aggregation_delay", delay)], "name string, value string")
    return topics, app


def blocks(spark, rows):
    data = [(BASE - dt.timedelta(seconds=age), i, 10, 1.0, 1.0, float(gas), txs)
            for i, (age, gas, txs) in enumerate(rows)]
    return spark.createDataFrame(data, "ts timestamp, identifier bigint, size bigint, difficulty double, "
                                       "gas_limit double, gas_used double, no_of_transactions bigint")


def test_eth_block_buckets_worked_example(spark):
    df = blocks(spark, [(86400, 1, 1), (86401, 10, 1), (86700, 20, 2), (86701, 30, 5)])
    topics, app = settings(spark)
    params = C.compaction_params(topics, app, "RAW_E_BLOCK")
    out = C.compact(df, C.RULES["eth_blocks"], params, AS_OF).collect()
    got = sorted(((BASE - r.ts).total_seconds(), r.gas_used, r.no_of_transactions, r.identifier) for r in out)
    assert got == [(86400, 1.0, 1, 0), (86700, 15.0, 2, 1), (86701, 30.0, 5, 3)]


def test_btc_bucket_rows_have_null_block_size(spark):
    data = [(BASE - dt.timedelta(seconds=90001 + i), 1.0, 2.0, 3.0, 4.0, 5.0, 7) for i in range(3)]
    df = spark.createDataFrame(data, "ts timestamp, block_time double, next_retarget double, difficulty double, "
                                     "estimated_sent double, miners_revenue double, block_size bigint")
    topics, app = settings(spark, 600, topic="RAW_B_BLOCK")
    out = C.compact(df, C.RULES["btc_stats"], C.compaction_params(topics, app, "RAW_B_BLOCK"), AS_OF).collect()
    assert len(out) == 1 and out[0].block_size is None and out[0].block_time == 1.0


def test_future_and_recent_rows_stay(spark):
    df = blocks(spark, [(-3600, 1, 1), (10, 2, 2), (86400, 3, 3)])
    topics, app = settings(spark)
    out = C.compact(df, C.RULES["eth_blocks"], C.compaction_params(topics, app, "RAW_E_BLOCK"), AS_OF)
    assert out.count() == 3


def test_maintenance_run_is_stable_on_rerun(spark):
    warehouse = fresh_subdir(spark, "test-warehouse")
    df = blocks(spark, [(86401 + 7 * i, i, i % 3) for i in range(200)])
    W.write_version(df, warehouse, "eth_blocks")
    topics, app = settings(spark)
    first = PC.run_compaction(spark, warehouse, topics, app, AS_OF, ["eth_blocks"]).first()
    assert first.rows_after == first.rows_before - first.compacted + first.created
    after_first = sorted(map(tuple, W.read_current(spark, warehouse, "eth_blocks").collect()))
    assert len(after_first) == first.rows_after
    version = W.current_version(spark, warehouse, "eth_blocks")
    second = PC.run_compaction(spark, warehouse, topics, app, AS_OF, ["eth_blocks"]).first()
    assert second.rows_after == second.rows_before == first.rows_after
    assert W.current_version(spark, warehouse, "eth_blocks") == version
    assert sorted(map(tuple, W.read_current(spark, warehouse, "eth_blocks").collect())) == after_first


def test_tables_of_unconfigured_topics_are_left_alone(spark):
    warehouse = fresh_subdir(spark, "test-warehouse")
    W.write_version(blocks(spark, [(200000, 1, 1), (200001, 2, 1)]), warehouse, "eth_blocks")
    topics, app = settings(spark)
    version = W.current_version(spark, warehouse, "eth_blocks")
    assert PC.run_compaction(spark, warehouse, topics.limit(0), app, AS_OF, ["eth_blocks"]).count() == 0
    assert W.current_version(spark, warehouse, "eth_blocks") == version


def test_emptied_date_partitions_are_gone(spark):
    warehouse = fresh_subdir(spark, "test-warehouse")
    # With as_of at noon, one 86400 s bucket holds 23:00 and 01:00 across midnight: the later day empties.
    rows = [(BASE - dt.timedelta(days=3, hours=-1), 1, 1), (BASE - dt.timedelta(days=3, hours=1), 2, 2)]
    data = [(ts, i, 10, 1.0, 1.0, float(g), t) for i, (ts, g, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "ts timestamp, identifier bigint, size bigint, difficulty double, "
                                     "gas_limit double, gas_used double, no_of_transactions bigint")
    W.write_version(df, warehouse, "eth_blocks")
    topics, app = settings(spark, interval=86400)
    PC.run_compaction(spark, warehouse, topics, app, "2024-05-01 12:00:00", ["eth_blocks"])
    version = W.current_version(spark, warehouse, "eth_blocks")
    dates = spark.read.parquet(f"{warehouse}/eth_blocks/v={version}").select(F.col("date").cast("string")).distinct().collect()
    assert [r[0] for r in dates] == ["2024-04-27"]


def test_recent_dates_are_left_alone_and_a_failed_run_can_be_repeated(spark, monkeypatch):
    warehouse = fresh_subdir(spark, "test-warehouse")
    df = blocks(spark, [(3600 * i, i, 1) for i in range(100)])
    W.write_version(df, warehouse, "eth_blocks")
    topics, app = settings(spark, interval=7200)
    before = sorted(W.read_current(spark, warehouse, "eth_blocks").collect())
    with monkeypatch.context() as patch:
        patch.setattr(W, "mark", lambda *_: (_ for _ in ()).throw(RuntimeError("made-up failure")))
        with pytest.raises(RuntimeError):
            PC.run_compaction(spark, warehouse, topics, app, AS_OF, ["eth_blocks"])
    assert sorted(W.read_current(spark, warehouse, "eth_blocks").collect()) == before
    PC.run_compaction(spark, warehouse, topics, app, AS_OF, ["eth_blocks"])
    dates = children(spark, f"{warehouse}/eth_blocks/v=2")
    assert max(d for d in dates if d.startswith("date=")) == "date=2024-04-30"
    assert "date=2024-05-01" in children(spark, f"{warehouse}/eth_blocks/v=1")
    params = C.compaction_params(topics, app, "RAW_E_BLOCK")
    expected = C.compact(df, C.RULES["eth_blocks"], params, AS_OF)
    assert sorted(W.read_current(spark, warehouse, "eth_blocks").select(*expected.columns).collect()) == sorted(expected.collect())
    PC.run_compaction(spark, warehouse, topics, app, "2024-05-03 00:00:00", ["eth_blocks"])
    assert W.read_current(spark, warehouse, "eth_blocks").count() < len(before) / 2 + 2


def test_compaction_query_counts(spark, sf001):
    report = {r.table_name: r for r in PC.history_compaction_run(spark, sf001).collect()}
    assert set(report) == {"exchange_prices", "prices", "eth_blocks", "btc_stats", "node_countries"}
    for r in report.values():
        assert r.rows_after == r.rows_before - r.compacted + r.created
    assert PC.compact_eth_blocks(spark, sf001).count() == report["eth_blocks"].rows_after
