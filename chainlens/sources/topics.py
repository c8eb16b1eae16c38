"""Topic messages: encode records as JSON messages, write and read message folders.

Records are published as ``(topic, value)`` with ``value`` a JSON object whose
field names are the topic's camelCase names.  Offline, a topic is a folder of
Parquet files with the envelope columns; with a Kafka connector on the
classpath the same frames go to ``format('kafka')``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_shape import TEXT_MAP
from ..schemas import ENVELOPE_SCHEMA, RAW_TOPIC_PATTERN, TOPIC_FIELDS
from .tables import stream_glob


def epoch_seconds(ts: Column) -> Column:
    """Epoch seconds of a timestamp, fraction kept."""
    return F.unix_micros(ts) / F.lit(1000000.0)


def encode_topic(df: DataFrame, topic: str, fields: dict[str, Column], keep: Sequence[Column] = ()) -> DataFrame:
    """One message per row: ``topic`` and the JSON object of ``fields`` (nulls kept), then the columns to ``keep``."""
    record = F.struct(*[col.alias(name) for name, col in fields.items()])
    return df.select(F.lit(topic).alias("topic"),
                     F.to_json(record, {"ignoreNullFields": "false"}).alias("value"), *keep)


def encode_records(records: DataFrame, topic: str, keep: Sequence[Column] = ()) -> DataFrame:
    """One message per record, with the JSON fields of the topic's layout.

    Readers of the topics expect times as epoch seconds and counts per country as text.
    """
    fields = {}
    for name, column, kind in TOPIC_FIELDS[topic]:
        if column == "timestamp":
            fields[name] = epoch_seconds(F.col("ts"))
        else:
            fields[name] = F.col(column).cast("map<string,string>") if kind == TEXT_MAP else F.col(column)
    return encode_topic(records, topic, fields, keep)


def write_messages(messages: DataFrame, folder: str, batch_id: int | None = None) -> None:
    """Append messages to a topic folder; a batch id makes a rewrite of the batch idempotent."""
    out = messages.withColumn("sent_at", F.current_timestamp())
    if batch_id is None:
        out.write.mode("append").parquet(folder)
    else:
        out.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_topics(spark: SparkSession, path: str, pattern: str = RAW_TOPIC_PATTERN) -> DataFrame:
    """Batch read of an envelope table, keeping topics that match ``pattern`` ignoring case."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path).filter(
        F.col("topic").rlike("(?i)" + pattern))


def stream_topics(spark: SparkSession, path: str, pattern: str = RAW_TOPIC_PATTERN,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of envelope files, keeping topics that match ``pattern`` ignoring case."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path)).filter(F.col("topic").rlike("(?i)" + pattern))


def kafka_topics(spark: SparkSession, servers: str, pattern: str = "(?i)RAW_.*") -> DataFrame:
    """Streaming read of a Kafka subscription pattern as envelopes (needs the Kafka connector)."""
    src = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribePattern", pattern).load())
    return src.select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))
