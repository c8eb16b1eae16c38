"""Ledger and wealth-concentration jobs over the Ethereum and Bitcoin exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..functions.timefns import as_of_ts
from ..operators import holders as H
from ..operators import ledger as L
from ..operators import owners as O
from ..session import fresh_subdir
from ..sources.tables import read_table

TRACE_COLS = ["trace_id", "block_timestamp", "call_type", "from_address", "to_address", "value", "status"]
TX_COLS = ["from_address", "block_number", "block_timestamp", "receipt_gas_used", "gas_price"]


def eth_inputs(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "chain_traces", TRACE_COLS),
            read_table(spark, base_dir, "chain_txs", TX_COLS),
            read_table(spark, base_dir, "chain_blocks", ["number", "miner"]))


def eth_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.eth_ledger(*eth_inputs(spark, base_dir))


def btc_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "btc_txs", ["block_timestamp", "inputs", "outputs"])


def btc_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.btc_ledger(btc_inputs(spark, base_dir))


def btc_owner_wealth(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Bitcoin wealth by owner; the owner of each holder is written to a table of its own."""
    txs, folder = btc_inputs(spark, base_dir).filter(F.col("block_timestamp") <= as_of_ts(as_of)), fresh_subdir(spark, "owners")
    O.holder_owners(L.account_balances(L.btc_ledger(txs), "holder", as_of), O.spending_links(txs)).write.parquet(folder)
    return O.owner_wealth(spark.read.parquet(folder))


def miner_fees(spark: SparkSession, base_dir: str) -> DataFrame:
    _, txs, blocks = eth_inputs(spark, base_dir)
    return L.miner_fees(txs, blocks)


def eth_daily_net_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.daily_net_flow(eth_ledger(spark, base_dir), "address").select("address", "date", "net_flow")


def btc_daily_net_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    flow = L.daily_net_flow(btc_ledger(spark, base_dir), "holder")
    return flow.select("holder", "date", (F.col("net_flow") * F.lit(L.SATOSHI_TO_BTC)).alias("net_flow"))


def eth_daily_balances(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return L.daily_balances(eth_ledger(spark, base_dir), "address", as_of).select("date", "address", "balance")


def btc_daily_balances(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    bal = L.daily_balances(btc_ledger(spark, base_dir), "holder", as_of)
    return bal.select("date", "holder", (F.col("balance") * F.lit(L.SATOSHI_TO_BTC)).alias("balance"))


def eth_large_holders(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                      min_share: float = 1e-4) -> DataFrame:
    return H.large_holders(eth_daily_balances(spark, base_dir, as_of), "address", min_share)


def eth_holder_ranks(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                     min_share: float = 1e-4) -> DataFrame:
    holders = eth_large_holders(spark, base_dir, as_of, min_share).select("date", "address", "balance")
    return H.rank_holders(holders, "address").select("date", "address", "balance", "holder_rank")


def eth_gini_daily(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                   min_share: float = 1e-4) -> DataFrame:
    holders = eth_large_holders(spark, base_dir, as_of, min_share).select("date", "address", "balance")
    return H.gini_by_day(holders, "address", "ETH")


def btc_sampled_holders(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                        floor: float = 1.0, target: int = 10000) -> DataFrame:
    return H.sampled_holders(btc_daily_balances(spark, base_dir, as_of), "holder", floor, target)


def btc_gini_daily(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                   target: int = 10000) -> DataFrame:
    sample = btc_sampled_holders(spark, base_dir, as_of, 1.0, target)
    return H.gini_by_day(sample, "holder", "BTC")


def richest_eth_account(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                        k: int = 1) -> DataFrame:
    return L.richest_accounts(eth_ledger(spark, base_dir), as_of, k, "ETH")


# Reference SQL (DuckDB, tables as views under their names) stating what the
# chain jobs return at the default as_of; tests compare the jobs with it.

_ETH_BOOK = """
    WITH traces AS (
        SELECT DISTINCT trace_id, block_timestamp, call_type, from_address, to_address, value, status
        FROM chain_traces),
    eligible AS (
        SELECT * FROM traces
        WHERE status = 1 AND (call_type IS NULL OR call_type NOT IN ('delegatecall', 'callcode', 'staticcall'))),
    book AS (
        SELECT to_address AS address, block_timestamp AS ts, CAST(value AS DECIMAL(38,0)) AS amount
        FROM eligible WHERE to_address IS NOT NULL
        UNION ALL
        SELECT from_address, block_timestamp, CAST(-CAST(value AS HUGEINT) AS DECIMAL(38,0))
        FROM eligible WHERE from_address IS NOT NULL
        UNION ALL
        SELECT from_address, block_timestamp,
               CAST(-(CAST(receipt_gas_used AS HUGEINT) * gas_price) AS DECIMAL(38,0))
        FROM chain_txs
        UNION ALL
        SELECT b.miner, t.block_timestamp, CAST(SUM(CAST(t.receipt_gas_used AS HUGEINT) * t.gas_price) AS DECIMAL(38,0))
        FROM chain_txs t JOIN chain_blocks b ON b.number = t.block_number
        GROUP BY b.miner, t.block_timestamp)"""

_BTC_BOOK = """
    WITH entries AS (
        SELECT block_timestamp AS ts, unnest(outputs) AS e, 1 AS sign FROM btc_txs
        UNION ALL
        SELECT block_timestamp, unnest(inputs), -1 FROM btc_txs),
    book AS (
        SELECT array_to_string(e.addresses, ',') AS holder, ts, CAST(sign * e.value AS BIGINT) AS amount
        FROM entries WHERE e.addresses IS NOT NULL AND len(e.addresses) > 0)"""

_WINDOW_DAYS = """
    days AS (SELECT CAST(d AS DATE) AS date
             FROM range(TIMESTAMP '2024-04-24', TIMESTAMP '2024-05-01', INTERVAL 1 DAY) t(d))"""

ETH_LEDGER_SQL = _ETH_BOOK + "\nSELECT address, ts, amount FROM book"

BTC_LEDGER_SQL = _BTC_BOOK + "\nSELECT holder, ts, amount FROM book"

MINER_FEES_SQL = """
SELECT b.miner, t.block_timestamp AS ts,
       CAST(SUM(CAST(t.receipt_gas_used AS HUGEINT) * t.gas_price) AS DECIMAL(38,0)) AS fees
FROM chain_txs t JOIN chain_blocks b ON b.number = t.block_number
GROUP BY b.miner, t.block_timestamp"""

ETH_DAILY_NET_FLOW_SQL = _ETH_BOOK + """
SELECT address, CAST(ts AS DATE) AS date, CAST(SUM(amount) AS DECIMAL(38,0)) AS net_flow
FROM book GROUP BY 1, 2"""

BTC_DAILY_NET_FLOW_SQL = _BTC_BOOK + """
SELECT holder, CAST(ts AS DATE) AS date, SUM(amount) * 1e-8 AS net_flow FROM book GROUP BY 1, 2"""

_ETH_BALANCES = _ETH_BOOK + """,
    flow AS (SELECT address, CAST(ts AS DATE) AS date, SUM(amount) AS net_flow FROM book
             WHERE CAST(ts AS DATE) < DATE '2024-05-01' GROUP BY 1, 2),""" + _WINDOW_DAYS + """,
    balances AS (SELECT d.date, f.address, CAST(SUM(f.net_flow) AS DECIMAL(38,0)) AS balance
                 FROM days d JOIN flow f ON f.date <= d.date GROUP BY 1, 2),
    supply AS (SELECT date, SUM(balance) AS supply FROM balances GROUP BY 1),
    large AS (SELECT b.date, b.address, b.balance,
                     CAST(b.balance AS DOUBLE) / CAST(s.supply AS DOUBLE) AS share
              FROM balances b JOIN supply s USING (date) WHERE s.supply <> 0),
    holders AS (SELECT * FROM large WHERE share >= 0.0001),
    ranked AS (SELECT date, address, balance,
                      row_number() OVER (PARTITION BY date ORDER BY balance DESC, address) AS holder_rank
               FROM holders)"""

ETH_DAILY_BALANCES_SQL = _ETH_BALANCES + "\nSELECT date, address, balance FROM balances"

ETH_LARGE_HOLDERS_SQL = _ETH_BALANCES + "\nSELECT date, address, balance, share FROM holders"

ETH_HOLDER_RANKS_SQL = _ETH_BALANCES + "\nSELECT date, address, balance, holder_rank FROM ranked"

ETH_GINI_DAILY_SQL = _ETH_BALANCES + """
SELECT date, 'ETH' AS coin,
       1 - 2 * SUM(CAST(balance AS DOUBLE) * (holder_rank - 0.5)) / (COUNT(*) * SUM(CAST(balance AS DOUBLE))) AS gini
FROM ranked GROUP BY date HAVING SUM(CAST(balance AS DOUBLE)) > 0 ORDER BY date"""

_BTC_BALANCES = _BTC_BOOK + """,
    flow AS (SELECT holder, CAST(ts AS DATE) AS date, SUM(amount) AS net_flow FROM book
             WHERE CAST(ts AS DATE) < DATE '2024-05-01' GROUP BY 1, 2),""" + _WINDOW_DAYS + """,
    balances AS (SELECT d.date, f.holder, SUM(f.net_flow) * 1e-8 AS balance
                 FROM days d JOIN flow f ON f.date <= d.date GROUP BY 1, 2),
    above AS (SELECT * FROM balances WHERE balance > 1),
    counts AS (SELECT date, COUNT(*) AS m FROM above GROUP BY 1),
    sampled AS (SELECT a.date, a.holder, a.balance FROM above a JOIN counts c USING (date)
                WHERE CAST((('0x' || substr(md5(a.holder), 1, 15))::BIGINT % 100000000) AS DOUBLE) / 100000000
                      <= 10000.0 / c.m),
    ranked AS (SELECT date, holder, balance,
                      row_number() OVER (PARTITION BY date ORDER BY balance DESC, holder) AS r FROM sampled)"""

BTC_DAILY_BALANCES_SQL = _BTC_BALANCES + "\nSELECT date, holder, balance FROM balances"

BTC_SAMPLED_HOLDERS_SQL = _BTC_BALANCES + "\nSELECT date, holder, balance FROM sampled"

BTC_GINI_DAILY_SQL = _BTC_BALANCES + """
SELECT date, 'BTC' AS coin, 1 - 2 * SUM(balance * (r - 0.5)) / (COUNT(*) * SUM(balance)) AS gini
FROM ranked GROUP BY date HAVING SUM(balance) > 0 ORDER BY date"""

RICHEST_ETH_ACCOUNT_SQL = _ETH_BOOK + """
SELECT TIMESTAMP '2024-05-01 00:00:00' AS ts, 'ETH' AS coin, address AS account_address,
       CAST(SUM(amount) AS DECIMAL(38,0)) AS balance
FROM book WHERE ts <= TIMESTAMPTZ '2024-05-01 00:00:00+00'
GROUP BY address ORDER BY balance DESC, address LIMIT 1"""


def gini_messages(gini: DataFrame) -> DataFrame:
    """Daily Gini rows as RAW_G_GINI messages (date as YYYY-MM-DD text)."""
    from ..sources.topics import encode_topic
    return encode_topic(gini, "RAW_G_GINI", {
        "date": F.date_format("date", "yyyy-MM-dd"), "coin": F.col("coin"), "gini": F.col("gini")})


def rich_account_messages(richest: DataFrame) -> DataFrame:
    """Richest-account rows as RAW_G_RICH_ACC messages, balance as a double."""
    from ..sources.topics import encode_topic, epoch_seconds
    return encode_topic(richest, "RAW_G_RICH_ACC", {
        "timestamp": epoch_seconds(F.col("ts")), "coin": F.col("coin"),
        "accountAddress": F.col("account_address"), "balance": F.col("balance").cast("double")})


def richest_btc_holder(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                       k: int = 1) -> DataFrame:
    """The Bitcoin holder with the largest all-time ledger balance, in BTC, stamped with the run time.

    The ledger counterpart of the scraped Bitcoin rich list: the same top
    account computed from the chain export instead of a web page.
    """
    top = L.richest_accounts(btc_ledger(spark, base_dir), as_of, k, "BTC", account="holder")
    return top.withColumn("balance", F.col("balance") * F.lit(L.SATOSHI_TO_BTC))


RICHEST_BTC_HOLDER_SQL = _BTC_BOOK + """
SELECT TIMESTAMP '2024-05-01 00:00:00' AS ts, 'BTC' AS coin, holder AS account_address,
       SUM(amount) * 1e-8 AS balance
FROM book WHERE ts <= TIMESTAMPTZ '2024-05-01 00:00:00+00'
GROUP BY holder ORDER BY SUM(amount) DESC, holder LIMIT 1"""
