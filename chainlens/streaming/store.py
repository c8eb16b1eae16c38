"""Stream-written tables, merged on read and folded by the maintenance job.

Each micro-batch appends its candidate rows, with their arrival order
(arrival, partition, offset), under ``<warehouse>/<table>/batch=<id>/``;
rewriting a batch id replaces only that folder, so a replayed micro-batch
leaves no duplicates.  Reading a table applies its key rule over all
batches, so the result does not depend on how the stream was cut into
batches or in which order they came.

``fold`` replaces the batches so far by one version of all tables.  It keeps
the arrival order of every row and all rejected claims, so rows stored later
are still judged as if nothing had been folded.  Folded batch folders are not
read any more; the storage's own retention may delete them.  All batches of a
warehouse come from one stream checkpoint, which numbers them in order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import claims, keyed
from ..schemas import TABLE_COLUMNS
from ..sources.files import children, mark

ORDER = ["arrival", "partition", "offset"]
CLAIMS = "_claims"
#: Tables with a key rule; ``heartbeats`` keeps each producer's latest ping.
KEYS = claims.KEYS | {"tokens": ["symbol"]}
DONE, FOLDS = "_done", "_folds"


def finish_batch(spark: SparkSession, warehouse: str, batch_id: int) -> None:
    """Note that all folders of a batch are written; only such batches are folded."""
    mark(spark, f"{warehouse}/{DONE}/{batch_id}")


def last_fold(spark: SparkSession, warehouse: str) -> int:
    """The last batch that is folded, or -1."""
    return max(map(int, children(spark, f"{warehouse}/{FOLDS}")), default=-1)


def batches(spark: SparkSession, warehouse: str, folder: str, upto: int | None = None) -> DataFrame | None:
    """The rows of a folder: its folded version and all later batches (None if nothing was written)."""
    folded = last_fold(spark, warehouse)
    names = {int(n.split("=")[1]) for n in children(spark, f"{warehouse}/{folder}") if n.startswith("batch=")}
    new = [f"{warehouse}/{folder}/batch={n}" for n in sorted(names) if n > folded and (upto is None or n <= upto)]
    parts = [_read(spark, f"{warehouse}/{folder}", new)] if new else []
    if folder in children(spark, f"{warehouse}/_folded/{folded}"):
        path = f"{warehouse}/_folded/{folded}/{folder}"
        parts.append(_read(spark, path, [path]))
    parts = [p for p in parts if p is not None]
    return parts[0].unionByName(parts[-1]) if len(parts) == 2 else parts[0] if parts else None


def _read(spark: SparkSession, root: str, paths: list[str]) -> DataFrame | None:
    try:
        rows = spark.read.option("basePath", root).parquet(*paths).drop("batch")
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return rows.drop("date") if "ts" in rows.columns else rows


def _write(df: DataFrame, target: str) -> None:
    """Write a folder's rows, partitioned by date where rows carry a time."""
    if "ts" in df.columns:
        df.withColumn("date", F.to_date("ts")).write.mode("overwrite").partitionBy("date").parquet(target)
    else:
        df.write.mode("overwrite").parquet(target)


def write_batch(df: DataFrame, warehouse: str, folder: str, batch_id: int) -> None:
    """Replace one batch's rows of a folder."""
    _write(df, f"{warehouse}/{folder}/batch={batch_id}")


def _resolved(rows: DataFrame, folder: str) -> DataFrame:
    """The rows that stay, with all columns."""
    if folder == CLAIMS:
        return claims.settled(rows)
    if folder == "heartbeats":
        return rows.groupBy("api").agg(F.max("last_ping").alias("last_ping"))
    return keyed.pick_per_key(rows, KEYS[folder], last=folder == "eth_blocks").select(*rows.columns)


def read_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame | None:
    """A stream-written table as its rows (None if never written)."""
    if table == "errors":
        return read_errors(spark, warehouse)
    rows = batches(spark, warehouse, table)
    return None if rows is None else _resolved(rows, table).select(*TABLE_COLUMNS[table])


def read_errors(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """Producer error rows and dead letters: every claim that was rejected, whatever its table."""
    parts = []
    errors, found = batches(spark, warehouse, "errors"), batches(spark, warehouse, CLAIMS)
    if errors is not None:
        parts.append(_resolved(errors, "errors").select(*TABLE_COLUMNS["errors"]))
    if found is not None:
        parts.append(claims.error_rows(claims.rejected(found)))
    return parts[0].unionByName(parts[-1]) if len(parts) == 2 else parts[0] if parts else None


def fold(spark: SparkSession, warehouse: str) -> int:
    """Replace all finished batches by one version of each table; return the last batch in it, or -1.

    Tables are written beside the current ones and count from the moment the
    fold's marker exists, all at once.  A failed fold changes nothing for
    readers or the stream, and without new batches there is nothing to do.
    """
    upto, folded = max(map(int, children(spark, f"{warehouse}/{DONE}")), default=-1), last_fold(spark, warehouse)
    if upto <= folded:
        return folded
    for folder in [*TABLE_COLUMNS, CLAIMS]:
        rows = batches(spark, warehouse, folder, upto)
        if rows is not None:
            _write(_resolved(rows, folder), f"{warehouse}/_folded/{upto}/{folder}")
    mark(spark, f"{warehouse}/{FOLDS}/{upto}")
    return upto
