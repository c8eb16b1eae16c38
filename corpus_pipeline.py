"""Prepare a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it
keeps.  ``run`` writes every stage's result to the cluster's shared folder and
hands it on from there, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chainlens.llm import decontaminate, language, mixing, neardup, sharding
from chainlens.llm.queries import SIMHASH_WORDS, table
from chainlens.session import fresh_subdir


def known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without any letter, which have no language, and fill in missing languages."""
    return language.with_languages(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return neardup.keep_first_copies(docs, SIMHASH_WORDS)


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Items under five words don't count: such short texts turn up anywhere.
    Rows that share an id, or have none, go together.
    """
    found = decontaminate.find_leaks(docs, table(spark, base_dir, "benchmark"))
    leaky = found.where(F.col("words") >= decontaminate.SHINGLE).select(F.col("doc_id").alias("leaky")).distinct()
    return docs.join(leaky, F.col("doc_id").eqNullSafe(F.col("leaky")), "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or drop documents to meet the sources' target shares, in training order."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    return mixing.training_order(mixing.assign_positions(rows)).select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut the documents, in the order in which they are stored, into sixteen shards of near-equal size."""
    return sharding.shard_documents(docs, shards=16, order=mixing.stored_order(docs))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmark),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``."""
    docs, folder = table(spark, base_dir, "documents"), fresh_subdir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
