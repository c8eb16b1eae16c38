"""Dashboard views over the stored market and network tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def price_spread(exchange_prices: DataFrame) -> DataFrame:
    """Minimum, maximum and unweighted mean price per exact time and coin."""
    return exchange_prices.groupBy("ts", "coin").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"))


def daily_avg_price(prices: DataFrame, coins: tuple[str, ...] = ("BTC", "ETH")) -> DataFrame:
    """Unweighted mean price per coin and UTC day, for the named coins."""
    return (prices.filter(F.col("coin").isin(*coins))
            .groupBy("coin", F.to_date("ts").alias("date"))
            .agg(F.avg("price").alias("avg_price")))


def cube(df: DataFrame, attributes: dict[str, Column], measures: dict[str, Column],
         count_name: str | None = None) -> DataFrame:
    """Group by the chosen attributes and apply one aggregate per measure."""
    aggs = [agg.alias(name) for name, agg in measures.items()]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*[c.alias(n) for n, c in attributes.items()]).agg(*aggs)


PRICE_MEASURES = ["price", "market_cap", "volume_24h", "change_24h"]
ETH_BLOCK_MEASURES = ["size", "difficulty", "gas_limit", "gas_used", "no_of_transactions"]
BTC_BLOCK_MEASURES = ["block_time", "next_retarget", "difficulty", "estimated_sent", "miners_revenue",
                      "block_size"]


def price_cube(prices: DataFrame, attributes: dict[str, Column] | None = None,
               measures: dict[str, Column] | None = None) -> DataFrame:
    """Price cube; by default the mean of each measure per coin and UTC day."""
    attributes = attributes or {"coin": F.col("coin"), "date": F.to_date("ts")}
    measures = measures or {m: F.avg(m) for m in PRICE_MEASURES}
    return cube(prices, attributes, measures, "row_count")


def eth_block_cube(blocks: DataFrame, attributes: dict[str, Column] | None = None,
                   measures: dict[str, Column] | None = None) -> DataFrame:
    """Ethereum block cube; by default the daily mean of each block measure."""
    attributes = attributes or {"date": F.to_date("ts")}
    measures = measures or {m: F.avg(m) for m in ETH_BLOCK_MEASURES}
    return cube(blocks, attributes, measures, "blocks")


def btc_block_cube(stats: DataFrame, attributes: dict[str, Column] | None = None,
                   measures: dict[str, Column] | None = None) -> DataFrame:
    """Bitcoin statistics cube; by default the daily mean of each measure."""
    attributes = attributes or {"date": F.to_date("ts")}
    measures = measures or {m: F.avg(m) for m in BTC_BLOCK_MEASURES}
    return cube(stats, attributes, measures, "row_count")


def blocks_with_gas(blocks: DataFrame, gas: DataFrame) -> DataFrame:
    """Blocks with their gas quote; both sides are unique on block number."""
    quotes = gas.select(F.col("block_number").alias("identifier"), "safe_gas_price", "block_time")
    return blocks.join(quotes, "identifier").select(
        "ts", "identifier", "size", "difficulty", "gas_limit", "gas_used", "no_of_transactions",
        "safe_gas_price", "block_time")


def node_geo(node_countries: DataFrame, countries: DataFrame) -> DataFrame:
    """Node counts with each known country's coordinates.

    The country table is a fixed lookup of a few hundred codes, so it is
    broadcast.
    """
    geo = F.broadcast(countries.select(F.col("iso_code").alias("country"), "latitude", "longitude"))
    return node_countries.join(geo, "country").select("ts", "coin", "latitude", "longitude", "nodes")


def attach_dimension(facts: DataFrame, dimension: DataFrame, fact_key: str, dim_key: str,
                     columns: dict[str, str]) -> DataFrame:
    """To-one lookup: every fact row once, with the named dimension columns (null when unmatched).

    The dimension key is unique, so no fact row repeats.  Some dimensions, such
    as tokens, grow with the stream; the join is chosen by their measured size.
    """
    dim = dimension.select(F.col(dim_key).alias(fact_key), *[F.col(src).alias(dst) for dst, src in columns.items()])
    return facts.join(dim, fact_key, "left").select(*facts.columns, *columns)


def expand_dimensions(facts: DataFrame, assets: DataFrame, markets: DataFrame) -> DataFrame:
    """Exchange price facts with coin and exchange attributes."""
    with_coin = attach_dimension(facts, assets, "coin", "short_name",
                                 {"coin_name": "long_name", "coin_description": "description"})
    return attach_dimension(with_coin, markets, "stock_market", "short_name",
                            {"market_name": "long_name", "market_url": "url"}).select(
        "ts", "coin", "stock_market", "price", "coin_name", "coin_description", "market_name", "market_url")


def latest_rows(df: DataFrame, key: str = "coin", time_col: str = "ts",
                mode: str = "per_key") -> DataFrame:
    """Rows at the latest time of their key, or (``any_key``) at any key's latest time.

    The per-key maxima come from a map-side combined aggregation and are
    joined back; adaptive execution broadcasts them when they prove small.
    """
    maxima = df.groupBy(key).agg(F.max(time_col).alias(time_col))
    if mode == "per_key":
        return df.join(maxima, [key, time_col], "left_semi").select(*df.columns)
    if mode == "any_key":
        return df.join(maxima.select(time_col).distinct(), time_col, "left_semi").select(*df.columns)
    raise ValueError(f"unknown mode {mode!r}")


# KPIs compared with the price: table, columns, and the coin of tables without a coin column.
PRICE_KPIS = [
    ("sentiment", ["weighted_score"], None),
    ("node_totals", ["num_of_nodes"], None),
    ("gini", ["gini"], None),
    ("btc_stats", ["block_time", "difficulty", "estimated_sent", "miners_revenue", "block_size"], "BTC"),
    ("eth_blocks", ["gas_used", "no_of_transactions"], "ETH"),
    ("blocks_with_gas", ["safe_gas_price"], "ETH"),
]


def daily_kpis(tables: dict[str, DataFrame], coins: tuple[str, ...] = ("BTC", "ETH")) -> DataFrame:
    """``coin, kpi, date, value``: the unweighted daily mean of each column in ``PRICE_KPIS``."""
    out = None
    for table, columns, coin in PRICE_KPIS:
        df = tables[table]
        day = F.col("date") if "date" in df.columns else F.to_date("ts")
        daily = (df.withColumn("coin", F.lit(coin) if coin else F.col("coin")).where(F.col("coin").isin(*coins))
                 .groupBy("coin", day.alias("date")).agg(*[F.avg(c).alias(c) for c in columns])
                 .unpivot(["coin", "date"], columns, "kpi", "value").select("coin", "kpi", "date", "value"))
        out = daily if out is None else out.unionByName(daily)
    return out


def price_regression(prices: DataFrame, tables: dict[str, DataFrame],
                     coins: tuple[str, ...] = ("BTC", "ETH")) -> DataFrame:
    """Correlation and least-squares line of the daily price over each daily KPI.

    One row per coin and KPI, also without data.  A line needs two days and a
    KPI that varies; a correlation also needs a price that varies.
    """
    wanted = [(c, kpi) for _, columns, coin in PRICE_KPIS for kpi in columns for c in ([coin] if coin else coins)]
    x, y = F.col("value"), F.col("avg_price")
    varies = F.min(x) < F.max(x)
    fitted = (daily_kpis(tables, coins).join(prices, ["coin", "date"]).where(x.isNotNull() & y.isNotNull())
              .groupBy("coin", "kpi").agg(
                  F.count("*").alias("days"),
                  F.when(varies & (F.min(y) < F.max(y)), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr(x, y)))).alias("correlation"),
                  F.when(varies, F.regr_slope(y, x)).alias("slope"),
                  F.when(varies, F.regr_intercept(y, x)).alias("intercept")))
    return (prices.sparkSession.createDataFrame(wanted, "coin string, kpi string").join(fitted, ["coin", "kpi"], "left")
            .select("coin", "kpi", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
                    "correlation", "slope", "intercept"))
