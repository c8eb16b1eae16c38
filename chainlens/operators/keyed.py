"""Keyed writes: which incoming row a table keeps when keys repeat.

Winners are picked with ``min_by``/``max_by`` aggregations, which combine
map-side before the shuffle, so a key holding a large share of all rows does
not land whole in one task.  Losers are found by joining rows back to their
key's winner; adaptive execution splits a skewed key's partition.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = ["arrival", "partition", "offset"]


class Ingested(NamedTuple):
    """Rows a table accepts, and error rows (api, ts, message) for the rest."""

    accepted: DataFrame
    rejected: DataFrame


def error_rows(df: DataFrame, message: Column | str, identity: bool = False) -> DataFrame:
    """(api, ts, message) per rejected row.

    ``identity`` also keeps partition, offset and a hash of the row, which
    tells several rejected rows of one message from copies of one row.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    plain = [c for c, kind in df.dtypes if not kind.startswith(("map", "variant"))]
    extra = [F.col("partition"), F.col("offset"), F.xxhash64(*plain).alias("row")] if identity else []
    return df.select(F.col("topic").alias("api"), F.col("arrival").alias("ts"), msg.alias("message"), *extra)


def _order() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def pick_per_key(df: DataFrame, keys: list[str], last: bool = False) -> DataFrame:
    """One row per key: the first (or last) by arrival, partition, offset."""
    rest = [c for c in df.columns if c not in keys]
    pick = F.max_by if last else F.min_by
    chosen = df.groupBy(*keys).agg(pick(F.struct(*[F.col(c) for c in rest]), _order()).alias("_w"))
    return chosen.select(*keys, *[F.col("_w." + c).alias(c) for c in rest])


def losers(df: DataFrame, winners: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that share a key with a winner but are not the winner."""
    win = winners.select(*keys, _order().alias("_win"))
    return (df.join(win, keys).filter(_order() != F.col("_win")).drop("_win"))


def split_null_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    return df.filter(~has_null), df.filter(has_null)


def first_wins(df: DataFrame, keys: list[str], table: str, columns: list[str],
               log_conflicts: bool = True) -> Ingested:
    """Keep the first row per key; later rows are rejected (or skipped silently)."""
    keyed, null_keyed = split_null_keys(df, keys)
    winners = pick_per_key(keyed, keys)
    rejected = error_rows(null_keyed, f"null key ({', '.join(keys)}) for {table}")
    if log_conflicts:
        lost = losers(keyed, winners, keys)
        rejected = rejected.unionByName(error_rows(lost, f"repeated key ({', '.join(keys)}) in {table}"))
    return Ingested(winners.select(*columns), rejected)


def last_wins(df: DataFrame, keys: list[str], table: str, columns: list[str]) -> Ingested:
    """Keep the last row per key; earlier rows are replaced, not logged."""
    keyed, null_keyed = split_null_keys(df, keys)
    winners = pick_per_key(keyed, keys, last=True)
    return Ingested(winners.select(*columns),
                    error_rows(null_keyed, f"null key ({', '.join(keys)}) for {table}"))
