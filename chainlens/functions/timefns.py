"""Time conversions, all in UTC and all inside Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_ts(as_of: str) -> Column:
    """The run's reference time as a timestamp literal (UTC)."""
    return F.to_timestamp(F.lit(as_of))


# Epoch seconds of the years 1 to 9999, which timestamps and dates can hold.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def in_time_range(seconds: Column) -> Column:
    """Whether epoch seconds name a moment that a timestamp can hold (null for null)."""
    return seconds.between(FIRST_SECOND, LAST_SECOND)


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds, possibly fractional, cut down to the whole second; null out of range."""
    return F.timestamp_seconds(F.when(in_time_range(seconds), F.floor(seconds).cast("bigint")))


def age_seconds(ts: Column, as_of: str) -> Column:
    """Whole seconds from ``ts`` to the reference time."""
    return F.unix_seconds(as_of_ts(as_of)) - F.unix_seconds(ts)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)
