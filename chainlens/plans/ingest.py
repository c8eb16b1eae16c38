"""Ingest jobs: the topic log to stored fact, log and dimension rows (batch form).

The stream job in ``chainlens.streaming.ingest`` writes the same tables
incrementally; these batch jobs state what the tables hold after the whole
log, and serve as the inputs of the dashboard and maintenance jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ingest as I
from ..operators import topics as T
from ..sources.tables import read_table


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_messages")


def raw_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.read_raw_topics(feed(spark, base_dir))


def stored(spark: SparkSession, base_dir: str, table: str, raw: DataFrame | None = None) -> DataFrame:
    """Rows a table holds after ingesting the whole topic log (or the given envelopes).

    A replayed message repeats its key and its order, so the key rules drop it
    and message texts need no shuffle of their own.
    """
    dec = raw if raw is not None else feed(spark, base_dir)
    if table == "tokens":
        return I.ingest_token_dimension(dec)
    if table == "heartbeats":
        return I.ingest_heartbeats(dec)
    return I.KEYED_WRITERS[table](dec).accepted


def read_raw_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_topics(spark, base_dir)


def route_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.route_topics(raw_topics(spark, base_dir))


def decode_topic_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.decode_topic_values(T.decode(feed(spark, base_dir))).distinct()


def ingest_prices(spark, base_dir):
    return stored(spark, base_dir, "prices")


def ingest_exchange_prices(spark, base_dir):
    return stored(spark, base_dir, "exchange_prices")


def ingest_eth_blocks(spark, base_dir):
    return stored(spark, base_dir, "eth_blocks")


def ingest_btc_stats(spark, base_dir):
    return stored(spark, base_dir, "btc_stats")


def ingest_gas_quotes(spark, base_dir):
    return stored(spark, base_dir, "gas_quotes")


def ingest_token_metrics(spark, base_dir):
    return stored(spark, base_dir, "token_metrics")


def ingest_token_dimension(spark, base_dir):
    return stored(spark, base_dir, "tokens")


def ingest_node_countries(spark, base_dir):
    return stored(spark, base_dir, "node_countries")


def ingest_node_totals(spark, base_dir):
    return stored(spark, base_dir, "node_totals")


def ingest_sentiment(spark, base_dir):
    return stored(spark, base_dir, "sentiment")


def ingest_gini(spark, base_dir):
    return stored(spark, base_dir, "gini")


def ingest_rich_accounts(spark, base_dir):
    return stored(spark, base_dir, "richest_accounts")


def ingest_special_events(spark, base_dir):
    return stored(spark, base_dir, "special_events")


def ingest_recommendations(spark, base_dir):
    return stored(spark, base_dir, "recommendations")


def ingest_fetch_errors(spark, base_dir):
    return stored(spark, base_dir, "errors")


def ingest_heartbeats(spark, base_dir):
    return stored(spark, base_dir, "heartbeats")


def ingest_dead_letters(spark, base_dir):
    return I.dead_letters(feed(spark, base_dir))


def _decode_sql() -> str:
    """Reference SQL (DuckDB) of record validity and time for every routed topic."""
    from ..schemas import HEALTH_TOPIC, ROUTED_TOPICS, TOPIC_FIELDS, UNTIMED_TOPICS
    kinds = {"number": "('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')", "whole": "('UBIGINT', 'BIGINT', 'NULL')",
             "text": "('VARCHAR', 'NULL')"}
    branches = []
    for topic, fields in TOPIC_FIELDS.items():
        checks = ["json_type(j) = 'OBJECT'"]
        for field, _, kind in fields:
            if kind == "text_map":
                checks.append(
                    f"coalesce(json_type(j, '$.{field}') = 'NULL' OR (json_type(j, '$.{field}') = 'OBJECT' AND "
                    f"coalesce(list_bool_and(list_transform(json_keys(j, '$.{field}'), "
                    f"lambda k: json_type(json_extract(j, '$.{field}'), '$.\"' || k || '\"') IN ('VARCHAR', 'NULL'))), true)), true)")
            else:
                checks.append(f"coalesce(json_type(j, '$.{field}') IN {kinds[kind]}, true)")
        branches.append(f"WHEN '{topic}' THEN {' AND '.join(checks)}")
    branches.append(f"WHEN '{HEALTH_TOPIC}' THEN json_type(j) = 'VARCHAR'")
    untimed = ", ".join(f"'{t}'" for t in UNTIMED_TOPICS)
    topics = ", ".join(f"'{t}'" for t in ROUTED_TOPICS)
    return f"""
WITH raw AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM feed_messages
             WHERE topic IN ({topics})),
parsed AS (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM raw),
checked AS (SELECT *, coalesce(j IS NOT NULL AND CASE topic {' '.join(branches)} END, false) AS valid FROM parsed)
SELECT topic, "partition" AS partition, "offset" AS offset, "timestamp" AS arrival,
       CASE WHEN NOT valid THEN NULL
            WHEN topic = '{HEALTH_TOPIC}' THEN "timestamp"
            WHEN topic IN ({untimed}) THEN NULL
            ELSE coalesce(to_timestamp(floor(json_extract(j, '$.timestamp')::DOUBLE)), date_trunc('second', "timestamp"))
       END AS ts, valid
FROM checked"""


def _route_sql() -> str:
    from ..schemas import ROUTES
    values = ", ".join(f"('{t}', '{layer}', '{target}')" for t, layer, target in ROUTES)
    return f"""
WITH raw AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM feed_messages
             WHERE regexp_matches(topic, '^RAW_', 'i')),
routes(topic, layer, target) AS (VALUES {values})
SELECT r.topic, r."partition" AS partition, r."offset" AS offset, routes.layer, routes.target
FROM raw r JOIN routes USING (topic)"""


DECODE_TOPIC_VALUES_SQL = _decode_sql()

ROUTE_TOPICS_SQL = _route_sql()
