"""The fetcher job: landed API responses, read as a stream, to topic messages.

One streaming query encodes each micro-batch's records, errors and heartbeats
and writes them as one batch folder, which a replay of the batch replaces.
Two rules look beyond a batch: a block is published only when it differs from
the previous poll's, and a chat message only once.  Such messages are stored
with what the rule compares, and ``messages`` applies it to all that is
stored.  So a late poll is compared with its neighbours in time, a message id
is known for good, and the query keeps no state of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import normalize as N
from ..operators.sentiment import sentiment_rows
from ..plans.fetch import error_messages, ping_messages
from ..sources.tables import stream_glob
from ..sources.topics import encode_records

RESPONSES = "source string, fetched_at timestamp, body string"
#: ``series`` and ``number`` say what a message is compared by, and ``pos`` its place in its response.
STORED = "topic string, timestamp timestamp, value string, series string, number bigint, pos int"
#: Series of polls that count only on change.
POLLED = ("eth_block", "gas_station")


def _encoded(records: DataFrame, topic: str, series: Column | None = None, number: str | None = None,
             pos: str | None = None) -> DataFrame:
    """Messages of the records, stamped with the time of their response."""
    nothing = F.lit(None)
    return encode_records(records, topic, [
        F.col("fetched_at").alias("timestamp"), (nothing if series is None else series).cast("string").alias("series"),
        (F.col(number) if number else nothing).cast("bigint").alias("number"),
        (F.col(pos) if pos else nothing).cast("int").alias("pos")])


def encoders(assets: DataFrame, markets: DataFrame, lexicon: DataFrame) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """The messages of each kind of source, from its responses."""
    keep = ("fetched_at",)

    def chat(raw: DataFrame) -> DataFrame:
        scored = sentiment_rows(N.messages(raw, ("fetched_at", "pos"))[0], lexicon)
        return _encoded(scored, "RAW_G_STOCKTWITS_FETCHER", F.concat(F.lit("messages:"), "coin"), "msg_id", "pos")

    return {
        "quotes": lambda raw: _encoded(N.quotes(raw, assets, keep)[0], "RAW_G_PRICES"),
        "exchange_markets": lambda raw: _encoded(N.exchange_prices(raw, markets, keep)[0], "RAW_G_PRICE_VOLA"),
        "btc_stats": lambda raw: _encoded(N.btc_stats(raw, keep)[0], "RAW_B_BLOCK"),
        "eth_block": lambda raw: _encoded(N.block_polls(raw)[0], "RAW_E_BLOCK", F.lit("eth_block"), "identifier"),
        "gas_station": lambda raw: _encoded(N.gas_polls(raw)[0], "RAW_E_GASSTATION", F.lit("gas_station"), "block_number"),
        "token_listing": lambda raw: _encoded(N.token_listing(raw, keep)[0], "RAW_E_TOKEN"),
        "btc_nodes": lambda raw: _encoded(N.btc_node_counts(raw, keep)[0], "RAW_G_NODE_DISTRIBUTION"),
        "eth_nodes": lambda raw: _encoded(N.eth_node_census(raw, keep)[0], "RAW_G_NODE_DISTRIBUTION"),
        "messages": chat,
        "rich_list": lambda raw: _encoded(N.rich_list(raw, keep)[0], "RAW_G_RICH_ACC"),
    }


def batch_messages(raw: DataFrame, assets: DataFrame, markets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Everything that a batch of responses publishes, and what the rules across batches compare."""
    kinds = {r[0] for r in raw.select(F.split_part("source", F.lit(":"), F.lit(1))).distinct().collect()}
    parts = [encode(raw) for kind, encode in encoders(assets, markets, lexicon).items() if kind in kinds]
    parts.append(error_messages(N.fetch_errors(raw, assets, markets), keep=[F.col("ts").alias("timestamp")]))
    parts.append(ping_messages(raw, F.col("source"), [F.col("fetched_at").alias("timestamp")]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def start(spark: SparkSession, source: str, folder: str, checkpoint: str, assets: DataFrame, markets: DataFrame,
          lexicon: DataFrame, sources: tuple[str, ...] = tuple(N.SOURCE_TOPIC), trigger: dict | None = None,
          max_files_per_trigger: int | None = None):
    """Publish the responses that land in ``source`` to the message folder; 5 s trigger by default.

    ``sources`` limits the job to some fetchers; responses of others are ignored.
    """
    reader = spark.readStream.schema(RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        raw = batch.filter(F.col("source").isin(*sources)).persist()
        try:
            batch_messages(raw, assets, markets, lexicon).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
        finally:
            raw.unpersist()

    writer = reader.parquet(stream_glob(source)).writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """``topic, timestamp, value`` of all published messages.

    Batch boundaries and the order in which responses arrived change nothing.
    """
    stored = spark.read.schema(STORED + ", batch bigint").parquet(folder).drop("batch")
    chat = (stored.filter(F.col("series").startswith("messages:")).groupBy("series", "number")
            .agg(F.min_by(F.struct("topic", "timestamp", "value"), F.struct("timestamp", "pos")).alias("first")).select("first.*"))
    out = stored.filter(F.col("series").isNull()).select("topic", "timestamp", "value").unionByName(chat)
    for series in POLLED:
        polls = stored.filter(F.col("series") == series)
        out = out.unionByName(N.emit_on_change(polls, "number", "timestamp").select("topic", "timestamp", "value"))
    return out
