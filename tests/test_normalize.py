import datetime as dt

from chainlens.operators import normalize as N

T0 = dt.datetime(2024, 3, 1)


def responses(spark, rows):
    """Made-up landed API responses: (source, seconds after T0, body)."""
    data = [(s, T0 + dt.timedelta(seconds=t), b) for s, t, b in rows]
    return spark.createDataFrame(data, "source string, fetched_at timestamp, body string")


def test_btc_node_counts_example(spark):
    body = ('{"timestamp": 1709251200, "total_nodes": 4, "nodes": {'
            '"a": [0,0,0,0,0,0,0,"DE"], "b": [0,0,0,0,0,0,0,"DE"], "c": [0,0,0,0,0,0,0,"US"], '
            '"d": [0,0,0,0,0,0,0,null], "e": [0,1]}}')
    rows, errors = N.btc_node_counts(responses(spark, [("btc_nodes", 0, body), ("btc_nodes", 1, "{oops")]))
    row = rows.first()
    assert row.countries == {"DE": 2, "US": 1} and row.node_count == 4 and row.coin == "BTC"
    assert errors.count() == 1


def test_eth_node_census_example(spark):
    body = '[{"code": "DE", "value": 2}, {"code": "US", "value": 0}, {"code": "DE", "value": 3}]'
    row = N.eth_node_census(responses(spark, [("eth_nodes", 0, body)]))[0].first()
    assert row.countries == {"DE": 3} and row.node_count == 5


def test_emit_on_change_drops_repeats_of_previous_poll(spark):
    rows = [("gas_station", i, f'{{"blockNum": {b}, "safeLow": {i}}}') for i, b in enumerate([1, 1, 2, 1])]
    out = N.gas_quotes(responses(spark, rows))[0].orderBy("safe_gas_price").collect()
    assert [r.block_number for r in out] == [1, 2, 1]


def test_quotes_missing_asset_and_scaling(spark):
    assets = spark.createDataFrame([("BTC", 1), ("ETH", 1027)], "short_name string, asset_id bigint")
    body = '{"data": {"1": {"quote": {"USD": {"price": 5.0, "percent_change_24h": 12.5}}}, "7": {}}}'
    rows, errors = N.quotes(responses(spark, [("quotes", 0, body), ("quotes", 1, '{"status": 429}')]), assets)
    got = rows.collect()
    assert [(r.coin, r.price, r.change_24h, r.market_cap) for r in got] == [("BTC", 5.0, 0.125, None)]
    assert sorted(r.message for r in errors.collect())[0].startswith("asset ETH")
    assert errors.count() == 2


def test_exchange_prices_keys_and_missing_market(spark):
    markets = spark.createDataFrame([("HLX", "helix", "u", "usdt"), ("KST", "kestrel", "u", "usd")],
                                    "short_name string, long_name string, url string, quote_currency string")
    body = '{"result": {"market:helix:ethusdt": 3.5, "market:helix:btcusdt": 9, "market:kestrel:btcusd": null}}'
    rows, errors = N.exchange_prices(responses(spark, [("exchange_markets", 0, body)]), markets)
    assert sorted((r.coin, r.stock_market, r.price) for r in rows.collect()) == [
        ("BTC", "HLX", 9.0), ("ETH", "HLX", 3.5)]
    assert errors.count() == 2


def test_token_listing_false_price_and_missing_field(spark):
    full = ('{"symbol": "A", "address": "x", "name": "n", "holdersCount": 1, "issuancesCount": 2, "txsCount": 3, '
            '"price": {"ts": 1709251200, "marketCapUsd": null, "availableSupply": 1, "rate": 2, "volume24h": 3}}')
    skipped = '{"symbol": "B", "address": "x", "name": "n", "holdersCount": 1, "issuancesCount": 2, "txsCount": 3, "price": false}'
    skipped_too = '{"symbol": "C", "price": false}'
    lacking = '{"symbol": "D", "address": "x", "holdersCount": 1, "issuancesCount": 2, "txsCount": 3}'
    body = '{"tokens": [' + ",".join([full, skipped, skipped_too, lacking]) + "]}"
    rows, errors = N.token_listing(responses(spark, [("token_listing", 0, body)]))
    got = rows.collect()
    assert [(r.token, r.market_cap_usd, r.rate) for r in got] == [("A", None, 2.0)]
    assert errors.count() == 1


def test_messages_first_poll_wins_and_tags(spark):
    first = ('{"messages": [{"id": 1, "body": "a", "created_at": "2024-03-01T00:00:05Z",'
             ' "entities": {"sentiment": {"basic": "Bullish"}}}, {"id": 2, "body": "b", "created_at": "bad"}]}')
    later = '{"messages": [{"id": 1, "body": "changed", "created_at": "2024-03-01T00:00:05Z"}]}'
    rows, _ = N.messages(responses(spark, [("messages:BTC.X", 10, later), ("messages:BTC.X", 0, first),
                                           ("messages:ETH.X", 5, later)]))
    got = sorted((r.coin, r.msg_id, r.body, r.tag, r.created_at) for r in rows.collect())
    assert got == [("BTC", 1, "a", "Bullish", dt.datetime(2024, 3, 1, 0, 0, 5)),
                   ("BTC", 2, "b", None, None),
                   ("ETH", 1, "changed", None, dt.datetime(2024, 3, 1, 0, 0, 5))]


def test_rich_list_anywhere_in_page(spark):
    page = ('<html><body><p>x</p><table class="t" id="tblOne"><thead><tr><th>A</th></tr></thead><tbody>'
            '<tr><td>1</td><td><a href="/a/q">q1</a></td><td data-val="12.5">12.5</td></tr>'
            '<tr><td>2</td><td><a href="/a/r">r2</a></td><td data-val="3">3</td></tr></tbody></table>')
    rows, errors = N.rich_list(responses(spark, [("rich_list:ETH", 0, page),
                                                 ("rich_list:BTC", 0, "<html>busy</html>")]))
    assert [(r.coin, r.account_address, r.balance) for r in rows.collect()] == [("ETH", "q1", 12.5)]
    assert [r.api for r in errors.collect()] == ["RAW_G_RICH_ACC"]


def test_fetchers_match_reference_sql(spark, sf001, odd):
    from chainlens.plans import fetch as Fe

    from .reference import assert_same, duck
    for base in (sf001, odd):
        con = duck(base)
        for name in ["fetch_gas_quotes", "fetch_eth_blocks", "fetch_btc_stats", "fetch_quotes",
                     "fetch_exchange_prices", "fetch_rich_list"]:
            assert_same(getattr(Fe, name)(spark, base), con, getattr(Fe, name.upper() + "_SQL"))


def test_rich_list_row_of_another_table_is_not_taken(spark):
    page = ('<table id="tblOne"><tbody></tbody></table><table id="tblTwo"><tbody>'
            '<tr><td><a>other</a></td><td data-val="9">9</td></tr></tbody></table>')
    rows, errors = N.rich_list(responses(spark, [("rich_list:ETH", 0, page)]))
    assert rows.count() == 0 and errors.count() == 1


def test_times_out_of_range_are_errors_or_null(spark):
    stats = '{"timestamp": 1709294400000000000}'
    rows, errors = N.btc_stats(responses(spark, [("btc_stats", 0, stats)]))
    assert rows.count() == 0 and errors.count() == 1
    nodes = '{"timestamp": 1709294400000000, "total_nodes": 1, "nodes": {}}'
    assert [r.ts for r in N.btc_node_counts(responses(spark, [("btc_nodes", 0, nodes)]))[0].collect()] == [None]


def test_rich_list_takes_link_text_and_plain_numbers(spark):
    # Made-up pages: markup inside the link, and texts that only look like numbers.
    page = '<table id="tblOne"><tbody><tr><td><a><b>addr</b></a></td><td data-val="{}">x</td></tr></tbody></table>'
    values = ["12.5", "-3e2", "12d", "1f", "NaN", ""]
    rows = N.rich_list(responses(spark, [("rich_list:BTC", i, page.format(v)) for i, v in enumerate(values)]))[0].orderBy("ts").collect()
    assert {r.account_address for r in rows} == {"addr"}
    assert [r.balance for r in rows] == [12.5, -300.0, None, None, None, None]
