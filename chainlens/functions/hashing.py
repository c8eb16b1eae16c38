"""Deterministic address fingerprints for hash sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_MODULUS = 100000000


def fingerprint(text: Column) -> Column:
    """Integer value of the first 15 hex digits of the MD5 digest of the UTF-8 text."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def sample_fraction(text: Column) -> Column:
    """Fingerprint mod 1e8, scaled to [0, 1)."""
    return F.pmod(fingerprint(text), F.lit(SAMPLE_MODULUS)).cast("double") / float(SAMPLE_MODULUS)
