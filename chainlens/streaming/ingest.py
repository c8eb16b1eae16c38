"""The stream job: the mixed topic stream to every fact, log and dimension table.

One streaming query reads the envelopes and hands each micro-batch to
``write_microbatch``.  A batch appends, per table, its candidate rows with
their delivery identity and arrival order, and the claims that tell which
rows are rejected (bad layout, null key, unreadable date, repeated key).  Replayed deliveries and the key
rules that compare rows across batches (first wins, last wins, latest ping,
first symbol) are resolved when a table is read (see ``store``), so the
tables equal the batch ingest whatever the micro-batch boundaries, their
order, or how late a replay comes, and the stream keeps no state of its own.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import claims, keyed
from ..operators import ingest as I
from ..schemas import RAW_TOPIC_PATTERN, ROUTES, TABLE_COLUMNS
from ..sources.topics import stream_topics
from . import store

ORDER_COLS = ["topic", "arrival", "partition", "offset"]


def batch_outputs(raw: DataFrame, topics: set[str]) -> dict[str, DataFrame]:
    """Per folder, the rows one micro-batch appends: the tables that its topics feed, and all claims."""
    outputs = {}
    for table in sorted({target for topic, _, target in ROUTES if topic in topics}):
        if table == "heartbeats":
            outputs[table] = I.ingest_heartbeats(raw)
        elif table == "tokens":
            rows = I.token_rows(raw).select(F.col("token").alias("symbol"), "address", "name", *ORDER_COLS)
            outputs[table] = rows.filter(F.col("symbol").isNotNull())
        else:
            rows = I.eth_block_rows(raw) if table == "eth_blocks" else I.FIRST_WINS[table].candidates(raw)
            outputs[table] = keyed.split_null_keys(rows, claims.KEYS[table])[0].select(*TABLE_COLUMNS[table], *ORDER_COLS)
    if outputs:
        outputs[store.CLAIMS] = claims.claims(raw)
    return outputs


def write_microbatch(batch: DataFrame, batch_id: int, warehouse: str, parallelism: int = 8) -> None:
    """Append one micro-batch of envelopes to every folder it feeds.

    The folders are independent, so their writes run as concurrent Spark
    jobs; the batch's envelopes are persisted once for all of them.  Replays
    inside or across batches are exact copies, which the key rules drop.
    """
    raw = batch.filter(F.col("topic").rlike("(?i)" + RAW_TOPIC_PATTERN)).select(
        "topic", "partition", "offset", "timestamp", "value").persist()
    try:
        outputs = batch_outputs(raw, {r["topic"] for r in raw.select("topic").distinct().collect()})
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            futures = [pool.submit(store.write_batch, df, warehouse, folder, batch_id)
                       for folder, df in outputs.items()]
            for future in futures:
                future.result()
        store.finish_batch(batch.sparkSession, warehouse, batch_id)
    finally:
        raw.unpersist()


def start(spark: SparkSession, source: str, warehouse: str, checkpoint: str,
          trigger: dict | None = None, max_files_per_trigger: int | None = None,
          envelopes: DataFrame | None = None):
    """Start the stream job; ``trigger`` defaults to a 5 s processing-time trigger.

    ``source`` is a folder (or file) of envelope Parquet files; pass
    ``envelopes`` to use another streaming source such as Kafka.
    """
    if envelopes is None:
        envelopes = stream_topics(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = (envelopes.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_microbatch(df, batch_id, warehouse)))
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    return writer.start()


def table_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows stored per table after the stream (key rules applied)."""
    out = None
    for table in TABLE_COLUMNS:
        df = store.read_table(spark, warehouse, table)
        if df is None:
            row = spark.createDataFrame([(table, 0)], "table_name string, row_count bigint")
        else:
            row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out
