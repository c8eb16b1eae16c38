"""Typed access to JSON text through Spark's VARIANT type.

``try_parse_json`` turns text into a VARIANT (null when the text is not JSON)
and ``schema_of_variant`` names the JSON type of any path, which lets a record
be checked field by field without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = "number"   # any JSON number -> double
WHOLE = "whole"     # JSON integer -> bigint
TEXT = "text"       # JSON string -> string
TEXT_MAP = "text_map"  # JSON object whose values are strings -> map<string,string>
ANY = "any"         # anything, kept as raw JSON text

SPARK_TYPE = {NUMBER: "double", WHOLE: "bigint", TEXT: "string",
              TEXT_MAP: "map<string,string>", ANY: "string"}


def with_parsed(df: DataFrame, text: str, name: str = "v") -> DataFrame:
    """Add the parsed form of a JSON text column.

    A generator yields the value, so the optimizer can't copy the parse into
    every filter and field that reads it.
    """
    return df.select("*", F.inline(F.array(F.struct(F.try_parse_json(text).alias(name)))))


def _path(field: str) -> str:
    return "$." + field if field.replace("_", "").isalnum() else f"$['{field}']"


def type_of(v: Column, field: str | None = None) -> Column:
    """JSON type name of a path: null when absent, VOID for JSON null."""
    node = v if field is None else F.variant_get(v, _path(field), "variant")
    return F.schema_of_variant(node)


def is_object(v: Column) -> Column:
    return type_of(v).startswith("OBJECT")


def is_array(v: Column) -> Column:
    return type_of(v).startswith("ARRAY")


def is_text(v: Column) -> Column:
    return type_of(v) == F.lit("STRING")


def has_kind(v: Column, field: str, kind: str) -> Column:
    """True when the field is absent, JSON null, or of the expected kind."""
    t = type_of(v, field)
    missing = t.isNull() | (t == F.lit("VOID"))
    if kind == ANY:
        ok = F.lit(True)
    elif kind == NUMBER:
        ok = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    elif kind == WHOLE:
        ok = (t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")) & \
            F.try_variant_get(v, _path(field), "bigint").isNotNull()
    elif kind == TEXT:
        ok = t == F.lit("STRING")
    elif kind == TEXT_MAP:
        values = F.map_values(F.try_variant_get(v, _path(field), "map<string,variant>"))
        ok = t.startswith("OBJECT") & F.forall(
            values, lambda x: F.schema_of_variant(x).isin("STRING", "VOID"))
    else:
        raise ValueError(kind)
    return missing | ok


def get(v: Column, field: str, kind: str) -> Column:
    """Typed value of a field; null when absent, JSON null or of another kind."""
    if kind == ANY:
        return F.try_variant_get(v, _path(field), "string")
    value = F.try_variant_get(v, _path(field), SPARK_TYPE[kind])
    return F.when(has_kind(v, field, kind), value)


def present(v: Column, field: str) -> Column:
    """True when the field exists in the object, even as JSON null."""
    return type_of(v, field).isNotNull()


def is_void(v: Column, field: str) -> Column:
    """True when the field is present as JSON null."""
    return F.coalesce(type_of(v, field) == F.lit("VOID"), F.lit(False))
