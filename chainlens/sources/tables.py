"""Read the raw Parquet exports and lookup tables of a warehouse folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def ensure_utc(spark: SparkSession) -> None:
    """Dates and epoch conversions of the warehouse are UTC; pin the session clock to it."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") not in ("UTC", "Etc/UTC", "GMT", "Z"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one exported table; naming columns lets the scan prune the rest."""
    ensure_utc(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def stream_glob(path: str) -> str:
    """A path pattern a file stream accepts for a single-file table.

    File streams list a folder; for a table stored as one file the last
    name is turned into a one-name pattern.
    """
    if os.path.isdir(path) or any(ch in path for ch in "*?[{"):
        return path
    head, tail = os.path.split(path)
    return f"{head}/[{tail[0]}]{tail[1:]}"
