"""Names and markers in folders of any file system that Spark reaches."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def children(spark: SparkSession, path: str) -> set[str]:
    """Names in a folder; none for a folder that doesn't exist."""
    fs, hpath = _open(spark, path)
    return {s.getPath().getName() for s in fs.listStatus(hpath)} if fs.exists(hpath) else set()


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, which says that what it is named for is complete."""
    fs, hpath = _open(spark, path)
    fs.create(hpath, True).close()
