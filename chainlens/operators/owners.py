"""Owners of Bitcoin addresses: holders that spend together belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components


def spending_links(txs: DataFrame) -> DataFrame:
    """``holder, first``: each holder among a transaction's inputs with the smallest one there.

    Links grow with the inputs and not with their pairs.
    """
    named = F.filter("inputs", lambda i: F.coalesce(F.size(i["addresses"]) > 0, F.lit(False)))
    spenders = F.array_distinct(F.transform(named, lambda i: F.array_join(i["addresses"], ",")))
    return (txs.select(spenders.alias("spenders")).where(F.size("spenders") > 1)
            .select(F.explode("spenders").alias("holder"), F.array_min("spenders").alias("first"))
            .where("holder != first"))


def holder_owners(balances: DataFrame, links: DataFrame) -> DataFrame:
    """``holder, owner, balance``: the owner is the smallest holder that spending leads to."""
    owners = connected_components(links)
    return (balances.join(owners, F.col("holder") == F.col("node"), "left")
            .select("holder", F.coalesce("component", "holder").alias("owner"), "balance"))


def owner_wealth(owned: DataFrame) -> DataFrame:
    """``owner, holders, balance`` from each holder's owner and balance."""
    return owned.groupBy("owner").agg(F.count("*").alias("holders"), F.sum("balance").alias("balance"))
