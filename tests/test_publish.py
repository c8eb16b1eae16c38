import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chainlens.operators import ingest as I
from chainlens.operators import topics as T
from chainlens.operators.normalize import SOURCE_TOPIC
from chainlens.plans import chain as C
from chainlens.plans import fetch as Fe
from chainlens.plans import publish as P
from chainlens.schemas import ENVELOPE_SCHEMA


def _as_envelopes(messages):
    arrival = dt.datetime(2024, 5, 1)
    rows = messages.withColumn("partition", F.lit(0)).withColumn(
        "offset", F.monotonically_increasing_id()).withColumn("timestamp", F.lit(arrival))
    return T.read_raw_topics(rows.select(*[c.split()[0] for c in ENVELOPE_SCHEMA.split(", ")]))


def test_price_messages_decode_back_to_records(spark, sf001):
    records = Fe.fetch_quotes(spark, sf001)
    raw = _as_envelopes(Fe.encode_topic_messages(spark, sf001))
    decoded = I.KEYED_WRITERS["prices"](raw).accepted
    expected = records.withColumn("ts", F.date_trunc("second", "ts"))
    assert decoded.count() == expected.count()
    assert decoded.exceptAll(expected.select(*decoded.columns)).count() == 0


def test_gini_and_rich_account_messages_decode(spark):
    gini = spark.createDataFrame([(dt.date(2024, 4, 30), "ETH", 0.5)], "date date, coin string, gini double")
    raw = _as_envelopes(C.gini_messages(gini))
    assert [(r.date, r.coin, r.gini) for r in I.KEYED_WRITERS["gini"](raw).accepted.collect()] == [
        (dt.date(2024, 4, 30), "ETH", 0.5)]
    rich = spark.createDataFrame([(dt.datetime(2024, 5, 1), "ETH", "A", 68)],
                                 "ts timestamp, coin string, account_address string, balance bigint")
    raw = _as_envelopes(C.rich_account_messages(rich.withColumn("balance", F.col("balance").cast("decimal(38,0)"))))
    row = I.KEYED_WRITERS["richest_accounts"](raw).accepted.first()
    assert (row.account_address, row.balance) == ("A", 68.0)


def test_error_and_heartbeat_messages_decode(spark):
    errors = spark.createDataFrame([("RAW_G_PRICES", dt.datetime(2024, 5, 1, 0, 0, 1), "missing")],
                                   "api string, ts timestamp, message string")
    raw = _as_envelopes(Fe.error_messages(errors))
    row = I.KEYED_WRITERS["errors"](raw).accepted.first()
    assert (row.api, row.message) == ("RAW_G_PRICES", "missing")
    polls = spark.createDataFrame([("quotes", dt.datetime(2024, 5, 1), "{}")], "source string, fetched_at timestamp, body string")
    beats = _as_envelopes(Fe.heartbeat_messages(polls, "quotes", 'quotes "fetcher"'))
    assert I.ingest_heartbeats(beats).first().api == 'quotes "fetcher"'


@pytest.fixture(scope="module")
def published(spark, odd):
    return P.publish_fetched_records(spark, odd).cache()


def test_every_published_message_has_its_topics_layout(spark, odd, published):
    assert T.decode(_as_envelopes(published)).filter("not valid").count() == 0
    polls = spark.read.parquet(f"{odd}/api_responses.parquet").filter(F.col("source").isin(*SOURCE_TOPIC))
    assert published.filter("topic = 'RAW_HEALTH_CHECKS'").count() == polls.count()


@pytest.mark.parametrize("topic", sorted({topic for topic, _ in P.PRODUCERS}))
def test_published_records_decode_back(spark, odd, published, topic):
    decoded = T.records(_as_envelopes(published.filter(F.col("topic") == topic)), topic)
    columns = [c for c in decoded.columns if c not in ("topic", "partition", "offset", "arrival", "ts")]
    expected = None
    for source, records in P.PRODUCERS:
        if source == topic:
            rows = records(spark, odd)
            if "countries" in columns:
                rows = rows.withColumn("countries", F.col("countries").cast("map<string,string>"))
            rows = rows.select(*columns)
            expected = rows if expected is None else expected.unionByName(rows)

    def content(df):
        return Counter(repr([sorted(v.items()) if isinstance(v, dict) else v for v in r]) for r in df.collect())

    assert content(decoded.select(*columns)) == content(expected)
    assert expected.count() > 0


def test_chain_kpis_survive_a_missing_chain(spark, sf001, tmp_path):
    for name in ("chain_traces", "chain_txs", "chain_blocks"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    rows = P.publish_chain_kpis(spark, str(tmp_path)).collect()
    ginis = {(r.coin, r.date): r.value for r in rows if r.topic == "RAW_G_GINI"}
    assert ginis == {(r.coin, r.date): r.gini for r in C.eth_gini_daily(spark, sf001).collect()}
    richest = C.richest_eth_account(spark, sf001).first()
    assert [(r.coin, r.date, r.account_address, r.value) for r in rows if r.topic == "RAW_G_RICH_ACC"] == [
        ("ETH", dt.date(2024, 5, 1), richest.account_address, float(richest.balance))]
