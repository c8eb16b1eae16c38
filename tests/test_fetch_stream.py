import datetime as dt
import json
import os
from collections import Counter

from pyspark.sql import functions as F

from chainlens.plans import fetch, sentiment
from chainlens.session import fresh_subdir
from chainlens.sources.seeds import load_seed
from chainlens.sources.tables import read_table
from chainlens.streaming import publish

T0 = dt.datetime(2024, 3, 1)


def published(spark, base, parts, sources=tuple(publish.N.SOURCE_TOPIC)):
    """Messages of responses that land as one file after another, with a restart before the last."""
    run = fresh_subdir(spark, "publish-test")
    lookups = [read_table(spark, base, name) for name in ("asset_enum", "market_enum", "lexicon")]
    for group in (parts[:-1], parts[-1:]):
        for part in group:
            part.coalesce(1).write.mode("append").parquet(f"{run}/landed")
        publish.start(spark, f"{run}/landed", f"{run}/out", f"{run}/ck", *lookups, sources, {"availableNow": True}, 1).awaitTermination()
    return publish.messages(spark, f"{run}/out").collect()


def polls(spark, rows):
    """Made-up polls: source, seconds after T0, body."""
    return spark.createDataFrame([(s, T0 + dt.timedelta(seconds=t), b) for s, t, b in rows], publish.RESPONSES)


def test_blocks_are_published_on_change_whatever_the_order_of_arrival(spark, odd):
    # Blocks 1, 1, 2, 1, 1, 3 and, hours later, 3, null, 3; the polls at 10 s and 3 h come last.
    numbers = {0: 1, 10: 1, 20: 2, 30: 1, 40: 1, 50: 3, 9000: 3, 10800: None, 14400: 3}
    rows = [("eth_block", t, json.dumps({"number": n})) for t, n in numbers.items()] + [("eth_block", 5, "{oops")]
    late = [r for r in rows if r[1] in (20, 10800)]
    found = published(spark, odd, [polls(spark, [r for r in rows[::-1] if r not in late]), polls(spark, late)], ("eth_block",))
    blocks = sorted((m.timestamp, json.loads(m.value)["identifier"]) for m in found if m.topic == "RAW_E_BLOCK")
    assert [((t - T0).seconds, n) for t, n in blocks] == [(0, 1), (20, 2), (30, 1), (50, 3), (10800, None), (14400, 3)]
    assert Counter(m.topic for m in found if m.topic != "RAW_E_BLOCK") == {"RAW_FETCH_ERRORS": 1, "RAW_HEALTH_CHECKS": 10}


def test_chat_messages_are_published_once_from_their_first_poll(spark, odd):
    # The same message in three polls, months apart; the earliest poll lands last.
    bodies = [json.dumps({"messages": [{"id": 7, "body": text, "created_at": "2024-03-01T00:00:00Z"}]}) for text in ("good", "edited", "again")]
    parts = [polls(spark, [("messages:BTC.X", 5_000_000 * i, bodies[i])]) for i in (2, 1, 0)]
    found = [m for m in published(spark, odd, parts, ("messages:BTC.X",)) if m.topic == "RAW_G_STOCKTWITS_FETCHER"]
    assert [m.timestamp for m in found] == [T0]


def test_stream_publishes_what_the_fetchers_return(spark, odd):
    raw = read_table(spark, odd, "api_responses")
    parts = [raw.filter(F.pmod(F.xxhash64("source", "fetched_at", "body"), F.lit(2)) == i) for i in range(2)]
    found = Counter(m.topic for m in published(spark, odd, parts))
    jobs = [("RAW_G_PRICES", fetch.fetch_quotes), ("RAW_G_PRICE_VOLA", fetch.fetch_exchange_prices), ("RAW_B_BLOCK", fetch.fetch_btc_stats),
            ("RAW_E_BLOCK", fetch.fetch_eth_blocks), ("RAW_E_GASSTATION", fetch.fetch_gas_quotes), ("RAW_E_TOKEN", fetch.fetch_token_listing),
            ("RAW_G_NODE_DISTRIBUTION", fetch.fetch_btc_node_counts), ("RAW_G_NODE_DISTRIBUTION", fetch.fetch_eth_node_census),
            ("RAW_G_STOCKTWITS_FETCHER", sentiment.message_sentiment_scores), ("RAW_G_RICH_ACC", fetch.fetch_rich_list),
            ("RAW_FETCH_ERRORS", fetch.fetch_error_rows)]
    expected = Counter()
    for topic, job in jobs:
        expected[topic] += job(spark, odd).count()
    expected["RAW_HEALTH_CHECKS"] = raw.filter(F.col("source").isin(*publish.N.SOURCE_TOPIC)).count()
    assert found == +expected


def test_seed_keeps_na_code_and_empty_coordinates(spark):
    folder = fresh_subdir(spark, "seed")
    path = f"{folder}/countries.csv"
    os.makedirs(folder, exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write('iso_code,latitude,longitude,name\nNA,-22.9,18.5,Namibia\nUM,,,"Minor Outlying Islands, U.S."\n'
                'CI,7.5,-5.5,Côte d\'Ivoire\n')
    rows = {r.iso_code: r for r in load_seed(spark, path, "country_codes").collect()}
    assert rows["NA"].name == "Namibia" and rows["UM"].latitude is None
    assert rows["UM"].name == "Minor Outlying Islands, U.S." and rows["CI"].name == "Côte d'Ivoire"
