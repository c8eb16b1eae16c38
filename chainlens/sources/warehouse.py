"""Versioned, date-partitioned warehouse tables on any Hadoop file system.

A table folder holds versions ``v=<n>/date=<d>/part-*.parquet``.  A version
becomes current only once its commit marker ``_v<n>.committed`` exists, which
is written after all its files; readers take the highest committed version.
Replacing a table therefore never exposes a half-written state, and older
versions stay in place for the retention policy of the storage to expire.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import children, mark

_MARKER = re.compile(r"^_v(\d+)(?:\.before-(\d{4}-\d\d-\d\d))?\.committed$")


def committed_versions(spark: SparkSession, warehouse: str, table: str) -> list[tuple[int, dt.date | None]]:
    """Committed versions in order, each with the date before which it holds the table (None: all of it)."""
    found = filter(None, map(_MARKER.match, children(spark, f"{warehouse}/{table}")))
    return sorted((int(m[1]), dt.date.fromisoformat(m[2]) if m[2] else None) for m in found)


def current_version(spark: SparkSession, warehouse: str, table: str) -> int | None:
    versions = committed_versions(spark, warehouse, table)
    return versions[-1][0] if versions else None


def in_range(df: DataFrame, start: str | None, end: str | None, column: str = "ts") -> DataFrame:
    """Rows with ``start <= column < end``; an absent bound doesn't limit."""
    time = F.col(column)
    if start is not None:
        df = df.where(time >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(time < F.lit(end).cast("timestamp"))
    return df


def read_current(spark: SparkSession, warehouse: str, table: str,
                 start: str | None = None, end: str | None = None) -> DataFrame:
    """The committed current version of a table, without its partition column.

    ``start`` (inclusive) and ``end`` (exclusive) limit the rows' time; only
    the date folders that the range touches are read.
    """
    parts, since = [], None
    for version, before in reversed(committed_versions(spark, warehouse, table)):
        path = f"{warehouse}/{table}/v={version}"
        part = spark.read.option("basePath", path).parquet(path)
        parts.append(part if since is None else part.where(F.col("date") >= F.lit(since)))
        if before is None:
            break
        since = before if since is None else max(since, before)
    if not parts:
        raise FileNotFoundError(f"table {table} has no committed version in {warehouse}")
    df = reduce(DataFrame.unionByName, parts)
    if "ts" not in df.columns:
        return in_range(df, start, end, "date") if start or end else df
    if start is not None:
        df = df.where(F.col("date") >= F.to_date(F.lit(start).cast("timestamp")))
    if end is not None:
        df = df.where(F.col("date") <= F.to_date(F.lit(end).cast("timestamp")))
    return in_range(df.drop("date"), start, end)


def write_version(df: DataFrame, warehouse: str, table: str, before: dt.date | None = None) -> int:
    """Write a new version of a table (partitioned by UTC date of ts) and commit it.

    With ``before``, ``df`` replaces only the rows before that date; later
    dates stay where they are and aren't read or written.  What a failed
    attempt has left of the new version is overwritten.
    """
    spark = df.sparkSession
    version = (current_version(spark, warehouse, table) or 0) + 1
    target = f"{warehouse}/{table}/v={version}"
    if "ts" in df.columns:
        df.withColumn("date", F.to_date("ts")).write.mode("overwrite").partitionBy("date").parquet(target)
    else:
        df.write.mode("overwrite").parquet(target)
    mark(spark, f"{warehouse}/{table}/_v{version}{f'.before-{before}' if before else ''}.committed")
    return version
