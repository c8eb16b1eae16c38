"""The operators applied to a folder of exported tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chainlens.llm import chat, decontaminate, language, lines, mixing, neardup, quality, ranking, scoring, sharding, tokens, topk

SIMHASH_WORDS = 3


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed split of documents by their id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return neardup.near_duplicates(table(spark, base_dir, "documents"), SIMHASH_WORDS)


def shard_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen shards of near-equal bytes, with each document's place in its shard."""
    docs = table(spark, base_dir, "documents").withColumn("text_crc32", F.crc32(F.col("text").cast("binary")))
    sharded = sharding.shard_documents(docs, shards=16)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, base_dir, "documents").withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    found = language.identify(F.col("text"), language.learn_profiles(docs.where("not held_out")))
    return (docs.withColumn("found", found)
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each document is taken in a mix of sources, in order of first use."""
    mixed = mixing.assign_positions(table(spark, base_dir, "documents"))
    return (mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "positions")
            .orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return decontaminate.find_leaks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest inner products for every hundredth vector."""
    vectors = table(spark, base_dir, "embeddings").select(
        F.col("vec_id").alias("id"), topk.scaled_floor(F.col("embedding"), 1024).alias("vector"))
    return topk.top_k(vectors, F.col("id") % 100 == 0, 10)


def good_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that read like the trusted ones of their language."""
    labels = table(spark, base_dir, "labels").where("quality = 1 and toxic = 0")
    judged = quality.judge(table(spark, base_dir, "documents"), labels)
    return judged.where("keep").select("doc_id", "lang", "perplexity", "threshold")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model of nine tenths of them."""
    docs = table(spark, base_dir, "documents").withColumn("held_out", fold(F.col("doc_id"), 10) == 0)
    return scoring.score_documents(docs, "held_out")


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line that repeats an earlier line of the corpus, exactly or nearly, with the line that stays."""
    return lines.repeated_lines(table(spark, base_dir, "documents"))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's place and checksum, read back from the corpus's token files."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = tokens.read_tokens(tokens.write_tokens(table(spark, base_dir, "documents"), tokenizer))
    return found.select("doc_id", "start", F.expr("octet_length(tokens) div 4").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return ranking.rank(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation and of what is learned from it, read back from its formatted text."""
    found = chat.read_back(chat.format_conversations(turns))
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
