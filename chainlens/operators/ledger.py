"""Double-entry books and daily balances rebuilt from chain exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.timefns import as_of_ts

# Call types whose traces move no value of their own.
EXCLUDED_CALL_TYPES = ("delegatecall", "callcode", "staticcall")

WEI = "decimal(38,0)"
SATOSHI_TO_BTC = 1e-8


def valid_traces(traces: DataFrame) -> DataFrame:
    """Successful traces whose call type is null or moves value."""
    call_ok = F.col("call_type").isNull() | ~F.col("call_type").isin(*EXCLUDED_CALL_TYPES)
    return traces.filter((F.col("status") == 1) & call_ok)


def unique_traces(traces: DataFrame) -> DataFrame:
    """One copy per trace id; re-exported copies are whole-row copies."""
    cols = ["trace_id", "block_timestamp", "call_type", "from_address", "to_address", "value", "status"]
    return traces.select(*cols).distinct()


def tx_fee(gas_used: Column, gas_price: Column) -> Column:
    return gas_used.cast("decimal(20,0)") * gas_price.cast("decimal(20,0)")


def miner_fees(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Fees per miner and block time: gas used x gas price, whatever the status.

    Fees are summed per block before the join, so the join sees one row per
    block on each side.
    """
    per_block = (txs.groupBy("block_number", "block_timestamp")
                 .agg(F.sum(tx_fee(F.col("receipt_gas_used"), F.col("gas_price"))).alias("fees")))
    joined = per_block.join(blocks.select(F.col("number").alias("block_number"), "miner"), "block_number")
    return (joined.groupBy("miner", F.col("block_timestamp").alias("ts"))
            .agg(F.sum("fees").cast(WEI).alias("fees")))


def eth_ledger(traces: DataFrame, txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Signed wei amounts per address: transfers in and out, fees paid and earned."""
    eligible = valid_traces(unique_traces(traces))
    legs = eligible.select(
        F.col("block_timestamp").alias("ts"),
        F.inline(F.array(
            F.struct(F.col("to_address").alias("address"), F.col("value").cast(WEI).alias("amount")),
            F.struct(F.col("from_address").alias("address"), (-F.col("value")).cast(WEI).alias("amount")))))
    transfers = legs.filter(F.col("address").isNotNull()).select("address", "ts", "amount")
    paid = txs.select(F.col("from_address").alias("address"), F.col("block_timestamp").alias("ts"),
                      (-tx_fee(F.col("receipt_gas_used"), F.col("gas_price"))).cast(WEI).alias("amount"))
    earned = miner_fees(txs, blocks).select(F.col("miner").alias("address"), "ts",
                                            F.col("fees").alias("amount"))
    return transfers.unionByName(paid).unionByName(earned)


def btc_ledger(txs: DataFrame) -> DataFrame:
    """Signed satoshi amounts per holder: outputs credit, inputs debit.

    A holder is the entry's address list joined with ',' in stored order;
    entries without addresses are not booked.
    """
    entries = F.concat(
        F.transform(F.coalesce(F.col("outputs"), F.array()), lambda o: F.struct(
            o["addresses"].alias("addresses"), o["value"].alias("amount"))),
        F.transform(F.coalesce(F.col("inputs"), F.array()), lambda i: F.struct(
            i["addresses"].alias("addresses"), (-i["value"]).alias("amount"))))
    booked = txs.select(F.col("block_timestamp").alias("ts"), F.inline(entries))
    return (booked.filter(F.col("addresses").isNotNull() & (F.size("addresses") > 0))
            .select(F.array_join("addresses", ",").alias("holder"), "ts",
                    F.col("amount").cast("bigint").alias("amount")))


def daily_net_flow(ledger: DataFrame, account: str) -> DataFrame:
    """Exact sum of amounts per account and UTC day (partial aggregation map-side)."""
    return (ledger.groupBy(account, F.to_date("ts").alias("date"))
            .agg(F.sum("amount").alias("net_flow")))


def daily_balances(ledger: DataFrame, account: str, as_of: str, days: int = 7) -> DataFrame:
    """End-of-day balance per account for the ``days`` days before ``as_of``'s date.

    One aggregation per account sums what is booked up to the end of each day,
    so the ledger is shuffled once.  An account appears from its first active
    day, idle days carry the balance, and nothing dated on or after ``as_of``'s
    date counts.
    """
    today, booked = F.to_date(as_of_ts(as_of)), F.to_date("ts")
    ends = [F.date_sub(today, n) for n in range(days, 0, -1)]
    sums = [F.struct(end.alias("date"), F.sum(F.when(booked <= end, F.col("amount"))).alias("balance"))
            for end in ends]
    totals = (ledger.filter(booked < today).groupBy(account)
              .agg(F.min(booked).alias("since"), F.array(*sums).alias("balances")))
    return totals.select(account, F.inline(F.filter("balances", lambda d: d["date"] >= F.col("since"))))


def balance_spans(flows: DataFrame, account: list[str]) -> DataFrame:
    """``date, balance, next_date`` for each account and active date.

    ``flows`` has one ``net_flow`` per account and date, so an account has no
    more rows than the history has days, however busy it is.  ``next_date`` is
    the account's next active date, null for its last one.
    """
    days = Window.partitionBy(*account).orderBy("date")
    return flows.select(*account, "date", F.sum("net_flow").over(days).cast(WEI).alias("balance"),
                        F.lead("date").over(days).alias("next_date"))


def balances_on_days(spans: DataFrame, first: date, last: date) -> DataFrame:
    """The balance of every account on each day from ``first`` to ``last``, from its spans.

    A span gives its own days, so the plan is the same for a week and for ten years.
    """
    start = F.greatest("date", F.lit(first))
    stop = F.least(F.date_sub("next_date", 1), F.lit(last))
    days = F.explode(F.when(start <= stop, F.sequence(start, stop)))
    return spans.select(*[c for c in spans.columns if c not in ("date", "next_date")], days.alias("date"))


def account_balances(ledger: DataFrame, account: str, as_of: str) -> DataFrame:
    """All-time balance per account from entries up to ``as_of``."""
    return (ledger.filter(F.col("ts") <= as_of_ts(as_of)).groupBy(account)
            .agg(F.sum("amount").alias("balance")))


def richest_accounts(ledger: DataFrame, as_of: str, k: int = 1, coin: str = "ETH",
                     account: str = "address") -> DataFrame:
    """The k largest all-time balances, ties to the smaller address, stamped ``as_of``."""
    top = account_balances(ledger, account, as_of).orderBy(F.desc("balance"), F.asc(account)).limit(k)
    return top.select(as_of_ts(as_of).alias("ts"), F.lit(coin).alias("coin"),
                      F.col(account).alias("account_address"), "balance")
