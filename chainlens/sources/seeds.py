"""Seed files of the dimension and settings tables (headed CSV with explicit schemas).

Only the empty field is read as null, so the country code ``NA`` stays a
code and a country without coordinates gets null latitude and longitude.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SEED_SCHEMAS = {
    "country_codes": "iso_code string, latitude double, longitude double, name string",
    "topic_settings": ("topic string, aggregation_interval bigint, fetch_interval bigint, "
                       "notification_type string, notification_lower double, notification_upper double"),
    "app_settings": "name string, value string",
    "asset_enum": "short_name string, long_name string, description string, asset_id bigint",
    "market_enum": "short_name string, long_name string, url string, quote_currency string",
    "event_types": "name string, description string",
    "lexicon": "word string, valence double",
}


def load_seed(spark: SparkSession, path: str, table: str, delimiter: str = ",") -> DataFrame:
    """Read one seed file; quoted fields may hold the delimiter and accents (UTF-8)."""
    return (spark.read.schema(SEED_SCHEMAS[table]).option("header", True).option("sep", delimiter)
            .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
            .option("nullValue", "").option("mode", "FAILFAST").csv(path))
