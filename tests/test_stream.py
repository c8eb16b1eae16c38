import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chainlens.operators import ingest as I
from chainlens.plans import ingest as P
from chainlens.schemas import ENVELOPE_SCHEMA, TABLE_COLUMNS
from chainlens.session import fresh_subdir
from chainlens.sources.tables import read_table
from chainlens.streaming import ingest as S
from chainlens.streaming import jobs as J
from chainlens.streaming import store


def _split_feed(spark, base, parts):
    """The envelope table as several files in arrival order, to feed a stream in pieces."""
    folder = fresh_subdir(spark, "feed-files")
    feed = read_table(spark, base, "feed_messages")
    feed.repartitionByRange(parts, "timestamp", "partition", "offset").write.parquet(folder)
    return folder


def test_stream_equals_batch_across_batches_and_restart(spark, odd):
    source = _split_feed(spark, odd, 3)
    files = sorted(f for f in os.listdir(source) if f.endswith(".parquet"))
    assert len(files) >= 2
    run = fresh_subdir(spark, "stream-test")
    first = S.start(spark, source, f"{run}/wh", f"{run}/ck", trigger={"availableNow": True},
                    max_files_per_trigger=1)
    first.awaitTermination()
    again = S.start(spark, source, f"{run}/wh", f"{run}/ck", trigger={"availableNow": True})
    again.awaitTermination()
    counts = {r.table_name: r.row_count for r in S.table_counts(spark, f"{run}/wh").collect()}
    raw = P.raw_topics(spark, odd)
    for table in ["prices", "exchange_prices", "eth_blocks", "gas_quotes", "tokens", "node_countries",
                  "sentiment", "heartbeats"]:
        batch = P.stored(spark, odd, table)
        streamed = store.read_table(spark, f"{run}/wh", table).select(*batch.columns)
        assert counts[table] == batch.count(), table
        assert streamed.exceptAll(batch).count() == 0, table
    errors = P.stored(spark, odd, "errors").count() + I.dead_letters(raw).count()
    assert counts["errors"] == errors


def test_replayed_batch_leaves_no_duplicates(spark, odd):
    run = fresh_subdir(spark, "replay-test")
    feed = read_table(spark, odd, "feed_messages")
    S.write_microbatch(feed, 0, f"{run}/wh")
    S.write_microbatch(feed, 0, f"{run}/wh")
    assert store.read_table(spark, f"{run}/wh", "prices").count() == P.stored(spark, odd, "prices").count()


def test_read_raw_topics_stream_matches_batch(spark, odd):
    streamed = J.read_raw_topics(spark, odd)
    batch = P.raw_topics(spark, odd)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_rejected_rows_and_wild_times_are_logged_one_by_one(spark):
    # Made-up messages: three countries without a coin, and a time in microseconds.
    nodes = '{"timestamp": 1709294400, "coin": null, "nodeCount": 6, "countries": {"DE": "1", "FR": "2", "US": "3"}}'
    price = '{"timestamp": 1709294400000000, "coin": "BTC", "price": 1.0}'
    at = dt.datetime(2024, 3, 1, 12)
    feed = spark.createDataFrame([("RAW_G_NODE_DISTRIBUTION", 0, 1, at, nodes), ("RAW_G_PRICES", 0, 2, at, price)],
                                 ENVELOPE_SCHEMA)
    expected = sorted(I.dead_letters(feed).collect())
    assert sum(r.api == "RAW_G_NODE_DISTRIBUTION" for r in expected) == 4
    assert sum(r.api == "RAW_G_PRICES" for r in expected) == 1
    run = fresh_subdir(spark, "reject-test")
    S.write_microbatch(feed.union(feed), 0, f"{run}/wh")
    assert sorted(store.read_errors(spark, f"{run}/wh").collect()) == expected


def _content(spark, warehouse):
    return {table: sorted(map(repr, df.collect())) for table in TABLE_COLUMNS
            if (df := store.read_table(spark, warehouse, table)) is not None}


def test_folding_midway_changes_nothing(spark, odd):
    """Late and replayed messages come after the fold: the first half of the log is stored last."""
    feed = read_table(spark, odd, "feed_messages").withColumn("half", F.col("offset") % 2)
    late, early = feed.filter("half = 0").drop("half"), feed.filter("half = 1").drop("half")
    run = fresh_subdir(spark, "fold-test")
    for warehouse in ("plain", "folded"):
        for i, part in enumerate([early, late, early]):
            S.write_microbatch(part, i, f"{run}/{warehouse}")
            if warehouse == "folded" and i == 0:
                assert store.fold(spark, f"{run}/folded") == 0
    expected = _content(spark, f"{run}/plain")
    assert len(expected) == len(TABLE_COLUMNS) and _content(spark, f"{run}/folded") == expected
    assert store.fold(spark, f"{run}/folded") == store.fold(spark, f"{run}/folded") == 2
    assert _content(spark, f"{run}/folded") == expected
    assert len(expected["errors"]) == P.stored(spark, odd, "errors").count() + I.dead_letters(feed).count()


def test_a_failed_fold_leaves_the_tables_readable(spark, odd, monkeypatch):
    warehouse = fresh_subdir(spark, "failed-fold-test")
    S.write_microbatch(read_table(spark, odd, "feed_messages"), 0, warehouse)
    count = store.read_table(spark, warehouse, "prices").count()

    def broken(rows, folder):
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(store, "_resolved", broken)
        with pytest.raises(RuntimeError):
            store.fold(spark, warehouse)
    assert store.last_fold(spark, warehouse) == -1 and store.read_table(spark, warehouse, "prices").count() == count
    assert store.fold(spark, warehouse) == 0 and store.read_table(spark, warehouse, "prices").count() == count
