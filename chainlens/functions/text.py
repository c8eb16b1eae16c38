"""Message text cleaning before lexicon scoring (two regular-expression passes)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII digits, replaced by the word "number".
DIGITS = r"[0-9]+"

# Deleted in one left-to-right pass, first matching item wins at each
# position: '#', a line feed, an @mention, an http(s) link, the rest of a
# whitespace-free run holding an '@' with something after it, and runs of
# anything but ASCII letters and the plain space.  (?U) makes \s and \S
# cover all Unicode whitespace.
STRIP = r"(?U)#|\n|@\S+|https?://\S*|\S*@\S+|[^A-Za-z ]+"


def clean_text(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, DIGITS, "number"), STRIP, "")


def text_number(text: Column) -> Column:
    """A number written in digits, with an optional sign, fraction and exponent; null for any other text.

    A plain cast would also take type suffixes such as ``12d``.
    """
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))
