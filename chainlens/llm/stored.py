"""Results that are written block by block, so that only one block's data is held at a time."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from chainlens.session import fresh_subdir


def stored(spark: SparkSession, name: str, results: Iterable[DataFrame], schema: str) -> DataFrame:
    """All ``results`` as one table in the cluster's shared folder.

    Each result is computed and written before the next one is asked for, so
    what it needed on the driver and in the workers can be let go.
    """
    folder, written = fresh_subdir(spark, name), False
    for result in results:
        result.write.mode("append").parquet(folder)
        written = True
    return spark.read.schema(schema).parquet(folder) if written else spark.createDataFrame([], schema)
