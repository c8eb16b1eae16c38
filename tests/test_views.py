import datetime as dt

from chainlens.operators import market as M
from chainlens.operators import monitoring as Mon
from chainlens.plans import ingest as P
from chainlens.plans import views as V

from .reference import assert_same, duck

T1, T2 = dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 2)


def _prices(spark):
    return spark.createDataFrame([(T1, "BTC", 1.0), (T2, "BTC", 2.0), (T1, "ETH", 3.0)],
                                 "ts timestamp, coin string, price double")


def test_latest_rows_modes(spark):
    assert M.latest_rows(_prices(spark), mode="per_key").count() == 2
    assert M.latest_rows(_prices(spark), mode="any_key").count() == 3


def test_health_boundaries(spark):
    as_of = "2024-04-02 00:01:00"
    beats = spark.createDataFrame([("eq", dt.datetime(2024, 4, 2, 0, 0, 0)),
                                   ("late", dt.datetime(2024, 4, 1, 23, 59, 59)),
                                   ("frac", dt.datetime(2024, 4, 1, 23, 59, 59, 500000)),
                                   ("none", None)], "api string, last_ping timestamp")
    settings = spark.createDataFrame([("health_ping_interval", "60")], "name string, value string")
    got = {r.api: r.status for r in Mon.health_status(beats, settings, as_of).collect()}
    assert got == {"eq": "up", "late": "down", "frac": "up", "none": "up"}
    missing = spark.createDataFrame([("other", "1")], "name string, value string")
    assert {r.status for r in Mon.health_status(beats, missing, as_of).collect()} == {"up"}


def test_freshness_boundaries(spark):
    arrivals = spark.createDataFrame([("A", dt.datetime(2024, 4, 30, 23, 55)), ("B", dt.datetime(2024, 4, 30, 23, 54, 59)),
                                      ("C", None), ("D", T1)], "topic string, last_arrival timestamp")
    settings = spark.createDataFrame([("A", 300, 300), ("B", 300, 300), ("C", 1, 1)],
                                     "topic string, aggregation_interval bigint, fetch_interval bigint")
    got = {r.topic: r.status for r in Mon.data_freshness(arrivals, settings, "2024-05-01 00:00:00").collect()}
    assert got == {"A": "on-time", "B": "late", "C": "on-time"}


def test_topics_needing_rollup_matches_sql(spark, sf001):
    assert_same(V.topics_needing_rollup(spark, sf001), duck(sf001), V.TOPICS_NEEDING_ROLLUP_SQL)


def test_spread_laws_and_views_on_odd_rows(spark, odd):
    spread = V.price_spread(spark, odd).collect()
    assert spread and all(r.min_price <= r.avg_price <= r.max_price for r in spread if r.avg_price is not None)
    labels = {r.topic for r in V.last_arrivals(spark, odd).collect()}
    assert len(labels) == 10
    known = spark.read.parquet(f"{odd}/country_codes.parquet").withColumnRenamed("iso_code", "country")
    placed = V.stored(spark, odd, "node_countries").join(known, "country").select("ts", "coin", "latitude", "longitude", "nodes")
    got = V.node_geo(spark, odd)
    assert got.count() == placed.count() > 0 and got.exceptAll(placed).isEmpty()
    facts = V.expand_dimensions(spark, odd)
    assert facts.count() == V.stored(spark, odd, "exchange_prices").count()


PRICE_QUERIES = ["price_spread", "daily_avg_price", "price_cube", "latest_rows_per_coin", "latest_rows_any_coin",
                 "expand_dimensions"]


def _check(spark, base, name):
    fn = getattr(P, name, None) or getattr(V, name)
    assert_same(fn(spark, base), duck(base), getattr(V, name.upper() + "_SQL"))


def test_price_ingest_matches_reference_sql(spark, sf001, odd):
    for base in (sf001, odd):
        _check(spark, base, "ingest_prices")
        _check(spark, base, "ingest_exchange_prices")


def test_price_views_match_reference_sql(spark, sf001, odd):
    for base in (sf001, odd):
        for name in PRICE_QUERIES:
            _check(spark, base, name)


def test_more_tables_match_reference_sql(spark, sf001, odd):
    from chainlens.plans import compaction as PC
    for base in (sf001, odd):
        for name in ["ingest_btc_stats", "ingest_rich_accounts", "ingest_special_events", "ingest_recommendations",
                     "btc_block_cube", "compact_prices", "compact_exchange_prices", "compact_btc_stats",
                     "ingest_fetch_errors", "ingest_sentiment", "ingest_token_metrics", "ingest_eth_blocks",
                     "eth_block_cube", "compact_eth_blocks", "ingest_heartbeats", "ingest_gas_quotes",
                     "blocks_with_gas", "ingest_gini", "ingest_token_dimension", "ingest_node_countries",
                     "ingest_node_totals", "node_geo", "last_arrivals", "data_freshness", "health_status",
                     "compact_node_countries"]:
            fn = getattr(P, name, None) or getattr(V, name, None) or getattr(PC, name)
            assert_same(fn(spark, base), duck(base), getattr(V, name.upper() + "_SQL"))
