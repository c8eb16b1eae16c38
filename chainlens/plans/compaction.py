"""Compaction jobs: downsample the five configured time-series tables.

``compact_*`` return the table a run would leave behind.  ``history_compaction_run``
is the daily maintenance job: it writes the stored tables, replaces each by
its compacted form at one cutoff and reports what changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..operators import compaction as C
from ..session import fresh_subdir
from ..sources import warehouse as W
from ..sources.tables import read_table
from .ingest import stored


def _compact_stored(spark: SparkSession, base_dir: str, table: str, as_of: str) -> DataFrame:
    rule = C.RULES[table]
    params = C.compaction_params(read_table(spark, base_dir, "topic_settings"),
                                 read_table(spark, base_dir, "app_settings"), rule.topic)
    return C.compact(stored(spark, base_dir, table), rule, params, as_of)


def compact_exchange_prices(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    return _compact_stored(spark, base_dir, "exchange_prices", as_of)


def compact_prices(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    return _compact_stored(spark, base_dir, "prices", as_of)


def compact_eth_blocks(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    return _compact_stored(spark, base_dir, "eth_blocks", as_of)


def compact_btc_stats(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    return _compact_stored(spark, base_dir, "btc_stats", as_of)


def compact_node_countries(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    return _compact_stored(spark, base_dir, "node_countries", as_of)


def token_metrics_compaction(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store the token metrics, replace them by their compacted form and return the table."""
    warehouse = fresh_subdir(spark, "warehouse")
    W.write_version(stored(spark, base_dir, "token_metrics"), warehouse, "token_metrics")
    run_compaction(spark, warehouse, read_table(spark, base_dir, "topic_settings"),
                   read_table(spark, base_dir, "app_settings"), as_of, ["token_metrics"])
    return W.read_current(spark, warehouse, "token_metrics").select(*C.RULES["token_metrics"].columns)


REPORT_SCHEMA = "table_name string, rows_before bigint, rows_after bigint, compacted bigint, created bigint"


def run_compaction(spark: SparkSession, warehouse: str, topic_settings: DataFrame,
                   app_settings: DataFrame, as_of: str, tables: list[str] | None = None) -> DataFrame:
    """Replace each stored table by its compacted form at one cutoff; return a report.

    For each table the dates with old rows are written as a new version before
    it is committed, so a failure leaves the previous version current and no
    row is lost.  Recent dates are neither read nor written.  Date partitions
    that lose all their rows are simply absent from the new version.  A run that would change nothing writes nothing, so a
    rerun at the same ``as_of`` is a no-op.  Tables whose topic has no row in
    ``topic_settings``, a fixed lookup, are left alone and not reported.
    """
    report = []
    configured = {r["topic"] for r in topic_settings.select("topic").distinct().collect()}
    for table in tables or C.DAILY_TABLES:
        rule = C.RULES[table]
        if rule.topic not in configured:
            continue
        params = C.compaction_params(topic_settings, app_settings, rule.topic)
        current = W.read_current(spark, warehouse, table)
        oldest_kept = dt.datetime.fromisoformat(as_of) - dt.timedelta(seconds=params.first()["_delay"])
        day_after = oldest_kept.date() + dt.timedelta(days=1)
        aged = W.read_current(spark, warehouse, table, end=str(day_after)).select(*rule.columns)
        recent, old = C.split_by_age(aged, params, as_of)
        buckets = C.bucket_rows(old, rule)
        stats = (current.agg(F.count(F.lit(1)).alias("n")).crossJoin(
            old.agg(F.count(F.lit(1)).alias("old"))).crossJoin(
            buckets.agg(F.count(F.lit(1)).alias("new")))).first()
        before, compacted, created = int(stats["n"]), int(stats["old"]), int(stats["new"])
        unchanged = compacted == created and old.drop("_bucket").exceptAll(buckets).isEmpty()
        if compacted and not unchanged:
            W.write_version(recent.unionByName(buckets), warehouse, table, before=day_after)
        report.append((table, before, before - compacted + created, compacted, created))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def history_compaction_run(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store the five tables from the topic log, then run the maintenance job once."""
    warehouse = fresh_subdir(spark, "warehouse")
    for table in C.DAILY_TABLES:
        W.write_version(stored(spark, base_dir, table), warehouse, table)
    return run_compaction(spark, warehouse, read_table(spark, base_dir, "topic_settings"),
                          read_table(spark, base_dir, "app_settings"), as_of)
