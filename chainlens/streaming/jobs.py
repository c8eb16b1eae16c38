"""Stream jobs over a warehouse folder, run to completion and restarted once.

Each job reads the envelope table as a file stream (``availableNow``), stops,
and starts again from the same checkpoint, which must add nothing; the
result is then read back from what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_shape import SPARK_TYPE
from ..operators.normalize import SOURCE_TOPIC
from ..schemas import ENVELOPE_SCHEMA, TOPIC_FIELDS
from ..session import fresh_subdir
from ..sources.tables import read_table, table_path
from ..sources.topics import stream_topics
from . import ingest as stream_ingest
from . import publish, store


def _run_twice(start) -> None:
    for _ in range(2):
        query = start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def log_raw_topics(spark: SparkSession, source: str, log_dir: str, checkpoint: str,
                   trigger: dict | None = None):
    """Stream every RAW_ topic (any case) into a message log folder, one folder per batch.

    A replayed batch rewrites its own folder; replayed deliveries are exact
    copies and collapse when the log is read.
    """
    envelopes = stream_topics(spark, source)
    writer = (envelopes.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: df.write.mode("overwrite").parquet(
                  f"{log_dir}/batch={batch_id}")))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_raw_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw topic log as a stream: read, restart from the checkpoint, read back."""
    run = fresh_subdir(spark, "raw-topics")
    source = table_path(base_dir, "feed_messages")
    _run_twice(lambda: log_raw_topics(spark, source, f"{run}/log", f"{run}/checkpoint",
                                      trigger={"availableNow": True}))
    return (spark.read.schema(ENVELOPE_SCHEMA + ", batch int").parquet(f"{run}/log")
            .select("topic", "partition", "offset", "timestamp", "value").distinct())


def ingest_stream_to_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the stream job over the topic log (with a restart) and count each table's rows."""
    run = fresh_subdir(spark, "stream-warehouse")
    source = table_path(base_dir, "feed_messages")
    _run_twice(lambda: stream_ingest.start(spark, source, f"{run}/warehouse", f"{run}/checkpoint",
                                           trigger={"availableNow": True}))
    return stream_ingest.table_counts(spark, f"{run}/warehouse")


def compact_stream_versions(spark: SparkSession, base_dir: str, parts: int = 3) -> DataFrame:
    """Store the topic log over several micro-batches, fold them, and count each table before and after.

    The first fold takes place midway, and the stream goes on from its checkpoint.
    """
    run = fresh_subdir(spark, "stream-fold")
    feed = spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(base_dir, "feed_messages"))
    warehouse, log = f"{run}/warehouse", f"{run}/log"
    bounds = feed.selectExpr(f"percentile_approx(unix_micros(timestamp), array({', '.join(str(i / parts) for i in range(1, parts))}))").first()[0] or []
    part = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda b: b < F.unix_micros("timestamp")))
    for i in range(parts):
        feed.filter(part == i).write.mode("append").parquet(log)
        query = stream_ingest.start(spark, log, warehouse, f"{run}/checkpoint", trigger={"availableNow": True})
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        if i == 0:
            store.fold(spark, warehouse)
    before = stream_ingest.table_counts(spark, warehouse).collect()
    store.fold(spark, warehouse)
    before = spark.createDataFrame(before, "table_name string, rows_before bigint")
    after = stream_ingest.table_counts(spark, warehouse).withColumnRenamed("row_count", "rows_after")
    return before.join(after, "table_name")


def _published(spark: SparkSession, base_dir: str, sources: tuple[str, ...]) -> DataFrame:
    """Stream the landed responses to a message folder, with a restart, and read the messages back."""
    run, source = fresh_subdir(spark, "published"), table_path(base_dir, "api_responses")
    lookups = [read_table(spark, base_dir, name) for name in ("asset_enum", "market_enum", "lexicon")]
    _run_twice(lambda: publish.start(spark, source, f"{run}/messages", f"{run}/checkpoint", *lookups, sources,
                                     trigger={"availableNow": True}))
    return publish.messages(spark, f"{run}/messages")


def publish_api_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The messages of all fetchers: records, errors and heartbeats."""
    return _published(spark, base_dir, tuple(SOURCE_TOPIC))


def fetch_eth_blocks_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ethereum blocks as published from the stream of polls, one row for each change."""
    sent = _published(spark, base_dir, ("eth_block",)).filter(F.col("topic") == "RAW_E_BLOCK")
    fields = [(f, c, SPARK_TYPE[kind]) for f, c, kind in TOPIC_FIELDS["RAW_E_BLOCK"] if c != "timestamp"]
    record = F.from_json("value", ", ".join(f"{f} {kind}" for f, _, kind in fields))
    return (sent.select(F.col("timestamp").alias("ts"), record.alias("r"))
            .select("ts", *[F.col(f"r.{f}").alias(c) for f, c, _ in fields]))
