import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainlens.operators import ingest as I
from chainlens.operators import topics as T
from chainlens.plans import ingest as P
from chainlens.schemas import ENVELOPE_SCHEMA

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def envelopes(spark, rows):
    """Made-up topic deliveries: (topic, partition, offset, seconds after T0, value)."""
    data = [(t, p, o, T0 + dt.timedelta(seconds=s), v) for t, p, o, s, v in rows]
    return T.read_raw_topics(spark.createDataFrame(data, ENVELOPE_SCHEMA))


def test_read_raw_topics_keeps_raw_prefix_any_case_once(spark):
    raw = envelopes(spark, [
        ("RAW_G_PRICES", 0, 1, 0, "{}"), ("RAW_G_PRICES", 0, 1, 0, "{}"),
        ("raw_g_prices", 0, 2, 0, "{}"), ("RAW_G_CREDITS", 0, 3, 0, "{}"), ("ops_audit", 0, 4, 0, "{}")])
    assert sorted(r.topic for r in raw.collect()) == ["RAW_G_CREDITS", "RAW_G_PRICES", "raw_g_prices"]


def test_route_topics_exact_names_and_two_targets(spark):
    raw = envelopes(spark, [("RAW_E_TOKEN", 0, 1, 0, "{}"), ("raw_g_prices", 0, 2, 0, "{}"),
                            ("RAW_G_CREDITS", 0, 3, 0, "{}"), ("RAW_HEALTH_CHECKS", 0, 4, 0, '"x"')])
    got = sorted((r.topic, r.layer, r.target) for r in T.route_topics(raw).collect())
    assert got == [("RAW_E_TOKEN", "batch", "token_metrics"), ("RAW_E_TOKEN", "batch", "tokens"),
                   ("RAW_HEALTH_CHECKS", "control", "heartbeats")]


def test_decode_validity_and_time(spark):
    raw = envelopes(spark, [
        ("RAW_G_PRICES", 0, 1, 0.7, '{"timestamp": 1709294400.9, "coin": "BTC", "price": 1}'),
        ("RAW_G_PRICES", 0, 2, 0.7, '{"coin": "BTC", "price": "n/a"}'),
        ("RAW_G_PRICES", 0, 3, 0.7, '{"coin": "BTC", "price": 1'),
        ("RAW_G_PRICES", 0, 4, 1.7, '{"coin": "ETH", "price": null, "extra": [1]}'),
        ("RAW_G_PRICES", 0, 5, 0, '{"timestamp": 0, "coin": "ETH"}'),
        ("RAW_G_PRICES", 0, 6, 0, '{"coin": 5}'),
        ("RAW_E_BLOCK", 0, 7, 0, '{"identifier": 12.5}'),
        ("RAW_E_BLOCK", 0, 8, 0, '{"identifier": 12}'),
        ("RAW_G_NODE_DISTRIBUTION", 0, 9, 0, '{"countries": {"DE": "3", "US": 4}}'),
        ("RAW_HEALTH_CHECKS", 0, 10, 0.25, '"quotes_fetcher"'),
        ("RAW_HEALTH_CHECKS", 0, 11, 0, '{"a": 1}'),
        ("RAW_E_GASSTATION", 0, 12, 0, '{"blockNumber": 5}'),
    ])
    got = {r.offset: (r.valid, r.ts) for r in T.decode_topic_values(T.decode(raw)).collect()}
    assert got[1] == (True, dt.datetime(2024, 3, 1, 12, 0, 0))
    assert got[2] == (False, None) and got[3] == (False, None) and got[6] == (False, None)
    assert got[4] == (True, dt.datetime(2024, 3, 1, 12, 0, 1))
    assert got[5] == (True, dt.datetime(1970, 1, 1))
    assert got[7][0] is False and got[8][0] is True and got[9][0] is False
    assert got[10] == (True, T0 + dt.timedelta(seconds=0.25))
    assert got[11][0] is False
    assert got[12] == (True, None)


def test_first_last_and_insert_absent_rules(spark):
    # Same key twice, first x then y.
    raw = envelopes(spark, [
        ("RAW_E_TOKEN", 0, 1, 0, '{"timestamp": 100, "token": "ABC", "address": "x", "name": "x"}'),
        ("RAW_E_TOKEN", 0, 2, 5, '{"timestamp": 100, "token": "ABC", "address": "y", "name": "y"}'),
        ("RAW_E_TOKEN", 0, 3, 6, '{"timestamp": 101, "token": "abc", "address": "z", "name": "z"}'),
        ("RAW_E_GASSTATION", 0, 4, 0, '{"blockNumber": 7, "safeGasPrice": 1}'),
        ("RAW_E_GASSTATION", 0, 5, 1, '{"blockNumber": 7, "safeGasPrice": 2}'),
        ("RAW_E_BLOCK", 0, 6, 0, '{"timestamp": 100, "identifier": 9, "size": 1}'),
        ("RAW_E_BLOCK", 0, 7, 1, '{"timestamp": 100, "identifier": 9, "size": 2}'),
        ("RAW_E_BLOCK", 1, 1, 1, '{"timestamp": 100, "identifier": 10, "size": 3}'),
    ])
    tokens = {r.symbol: r.address for r in I.ingest_token_dimension(raw).collect()}
    assert tokens == {"ABC": "x", "abc": "z"}
    metrics = I.KEYED_WRITERS["token_metrics"](raw)
    assert metrics.accepted.count() == 2 and metrics.rejected.count() == 1
    gas = I.KEYED_WRITERS["gas_quotes"](raw)
    assert [r.safe_gas_price for r in gas.accepted.collect()] == [1.0] and gas.rejected.count() == 0
    blocks = I.ingest_eth_blocks(raw)
    assert sorted((r.identifier, r.size) for r in blocks.accepted.collect()) == [(9, 2), (10, 3)]
    assert blocks.rejected.count() == 0


def test_token_metrics_zero_fill_only_cap_and_supply(spark):
    raw = envelopes(spark, [("RAW_E_TOKEN", 0, 1, 0, '{"timestamp": 1, "token": "T", "rate": null}')])
    row = I.KEYED_WRITERS["token_metrics"](raw).accepted.first()
    assert (row.market_cap_usd, row.available_supply, row.rate) == (0.0, 0.0, None)


def test_node_countries_truncate_and_totals(spark):
    raw = envelopes(spark, [
        ("RAW_G_NODE_DISTRIBUTION", 0, 1, 0,
         '{"timestamp": 50, "coin": "BTC", "nodeCount": 40, "countries": {"DE": "12.7", "XZ": "x", "NA": "3"}}'),
        ("RAW_G_NODE_DISTRIBUTION", 0, 2, 1, '{"timestamp": 50, "coin": "BTC", "countries": {"DE": "1"}}'),
        ("RAW_G_N_PER_TIME", 0, 3, 2, '{"timestamp": 60, "coin": "BTC", "numOfNodes": 9}'),
    ])
    nodes = I.KEYED_WRITERS["node_countries"](raw)
    assert sorted((r.country, r.nodes) for r in nodes.accepted.collect()) == [("DE", 12), ("NA", 3), ("XZ", None)]
    assert nodes.rejected.count() == 1
    totals = sorted((r.ts.second, r.num_of_nodes) for r in I.KEYED_WRITERS["node_totals"](raw).accepted.collect())
    assert totals == [(50, 40), (0, 9)] or totals == sorted([(50, 40), (0, 9)])


def test_heartbeats_keep_latest_ping(spark):
    raw = envelopes(spark, [("RAW_HEALTH_CHECKS", 0, 1, 3.5, '"Quotes fetcher"'),
                            ("RAW_HEALTH_CHECKS", 0, 2, 1, '"Quotes fetcher"')])
    row = I.ingest_heartbeats(raw).first()
    assert row.api == "Quotes fetcher" and row.last_ping == T0 + dt.timedelta(seconds=3.5)


def test_dead_letters_cover_invalid_null_key_and_conflicts(spark):
    raw = envelopes(spark, [
        ("RAW_G_PRICES", 0, 1, 0, '{"timestamp": 1, "coin": "BTC"}'),
        ("RAW_G_PRICES", 0, 2, 1, '{"timestamp": 1, "coin": "BTC"}'),
        ("RAW_G_PRICES", 0, 3, 1, '{"timestamp": 1}'),
        ("RAW_E_TOKEN", 0, 4, 0, 'not json'),
        ("RAW_G_GINI", 0, 5, 0, '{"date": "2024-02-30", "coin": "BTC", "gini": 0.5}'),
    ])
    letters = I.dead_letters(raw).collect()
    by_api = sorted(r.api for r in letters)
    assert by_api == ["RAW_E_TOKEN", "RAW_E_TOKEN", "RAW_G_GINI", "RAW_G_PRICES", "RAW_G_PRICES"]
    assert all(r.message for r in letters)


@pytest.mark.parametrize("table", ["prices", "exchange_prices", "eth_blocks", "node_countries", "sentiment",
                                   "heartbeats", "tokens"])
def test_stored_tables_unique_on_key(spark, odd, table):
    keys = {"prices": ["ts", "coin"], "exchange_prices": ["ts", "coin", "stock_market"],
            "eth_blocks": ["identifier"], "node_countries": ["ts", "country", "coin"],
            "sentiment": ["msg_id", "coin"], "heartbeats": ["api"], "tokens": ["symbol"]}[table]
    df = P.stored(spark, odd, table)
    assert df.count() == df.select(*keys).distinct().count()
    assert df.filter(" OR ".join(f"{k} IS NULL" for k in keys)).count() == 0


def test_ingest_counts_add_up_with_dead_letters(spark, odd):
    raw = P.raw_topics(spark, odd)
    prices = T.decode_topic(raw, "RAW_G_PRICES")
    stored = P.stored(spark, odd, "prices").count()
    rejected = I.dead_letters(raw).filter(F.col("api") == "RAW_G_PRICES").count()
    assert stored + rejected == prices.count()


def test_route_and_decode_match_reference_sql(spark, sf001, odd):
    from .reference import assert_same, duck
    for base in (sf001, odd):
        con = duck(base)
        assert_same(P.route_topics(spark, base), con, P.ROUTE_TOPICS_SQL)
        assert_same(P.decode_topic_values(spark, base), con, P.DECODE_TOPIC_VALUES_SQL)
