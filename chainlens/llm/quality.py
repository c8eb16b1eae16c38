"""Quality filter: perplexity under a Kneser-Ney model of trusted text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from chainlens.llm.grams import gram_ids
from chainlens.llm.stored import stored

ORDER = 5
TRUSTED_DOCUMENTS = 20_000
SHARD_GRAMS = 1 << 22
BATCH_BYTES = 1 << 20
QUANTILE = 0.99
MARGIN = 1.25
LEAST_TRUSTED = 20


def _runs(texts: list[bytes], order: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of texts with their distinct n-grams, each byte's n-gram and each byte's text."""
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size + len(texts[stop]) <= BATCH_BYTES):
            size += len(texts[stop])
            stop += 1
        pad = bytes(order - 1)
        data = np.frombuffer(pad + pad.join(texts[start:stop]), np.uint8)
        lengths = np.array([len(t) for t in texts[start:stop]])
        owner = np.repeat(np.arange(stop - start), lengths)
        if len(owner):
            keys, ids = gram_ids(data, order)
            yield slice(start, stop), keys, ids[np.arange(len(owner)) + owner * (order - 1)], owner
        start = stop


def count_grams(docs: DataFrame, order: int) -> DataFrame:
    """``gram, count`` of all n-grams in ``text``; only rows with ``trusted`` add to the count.

    A text's first bytes follow zeros.  Tasks add up what they hold before rows are exchanged.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for frame in frames:
            trusted = frame["trusted"].to_numpy(bool)
            for part, keys, ids, owner in _runs(frame["text"].tolist(), order):
                n = np.bincount(ids, weights=trusted[part][owner], minlength=len(keys)).astype(np.int64)
                seen = np.bincount(ids, minlength=len(keys)) > 0
                held = pd.concat([held, pd.Series(n[seen], keys[seen])])
                if len(held) > SHARD_GRAMS:
                    held = held.groupby(level=0).sum()
                    if len(held) > SHARD_GRAMS // 2:
                        yield pd.DataFrame({"gram": held.index, "count": held.to_numpy()})
                        held = held[:0]
        held = held.groupby(level=0).sum()
        yield pd.DataFrame({"gram": held.index.astype("int64"), "count": held.to_numpy()})

    return docs.mapInPandas(count, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))


def discounts(counts: DataFrame) -> Column:
    """What modified Kneser-Ney takes off counts of one, two, and three or more."""
    n = counts.agg(*[F.count_if(F.col("count") == i).alias(f"n{i}") for i in (1, 2, 3, 4)]).first()
    y = n["n1"] / max(1, n["n1"] + 2 * n["n2"])
    off = [min(i, max(0.1, i - (i + 1) * y * n[f"n{i + 1}"] / max(1, n[f"n{i}"]))) for i in (1, 2, 3)]
    return F.when(F.col("count") == 1, off[0]).when(F.col("count") == 2, off[1]).otherwise(off[2])


def gram_probabilities(grams: DataFrame, order: int) -> DataFrame:
    """``gram, p``: the interpolated probability of each n-gram's last byte after the others.

    ``grams`` has ``gram, count`` with zeros for those outside the trusted
    text.  The highest order uses counts, lower ones the number of different
    bytes in front.  Counts, context totals and lower orders are joined by
    n-gram, shard by shard.
    """
    counts = {order: grams.where("count > 0")}
    for k in range(order - 1, 0, -1):
        counts[k] = counts[k + 1].groupBy(F.col("gram").bitwiseAND(F.lit(256 ** k - 1)).alias("gram")).agg(
            F.count("*").alias("count")).checkpoint()
    found = None
    for k in range(1, order + 1):
        off = discounts(counts[k])
        contexts = counts[k].groupBy(F.shiftright("gram", 8).alias("context")).agg(
            F.sum("count").alias("total"), F.sum(off).alias("spare"))
        own = counts[k].select(F.col("gram").alias("seen"), (F.col("count") - off).alias("sure"))
        wanted = grams.select(F.col("gram").bitwiseAND(F.lit(256 ** k - 1)).alias("gram")).distinct()
        joined = (wanted.join(own, F.col("gram") == F.col("seen"), "left")
                  .join(contexts, F.shiftright("gram", 8) == F.col("context"), "left"))
        if found is None:
            lower = F.lit(1 / 256)
        else:
            joined = joined.join(found.select(F.col("gram").alias("shorter"), F.col("p").alias("lower")),
                                 F.col("gram").bitwiseAND(F.lit(256 ** (k - 1) - 1)) == F.col("shorter"))
            lower = F.col("lower")
        found = joined.select("gram", F.when(F.col("total").isNull(), lower).otherwise(
            (F.coalesce("sure", F.lit(0.0)) + F.col("spare") * lower) / F.col("total")).alias("p")).checkpoint()
    return found


def log_probability(text: Column, keys: np.ndarray, logs: np.ndarray, order: int) -> Column:
    """The summed log10 probability of a text's n-grams that are among the sorted ``keys``."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts))
        for part, own, ids, owner in _runs(texts.tolist(), order):
            place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            value = np.where(keys[place] == own, logs[place], 0.0)
            out[part] = np.bincount(owner, weights=value[ids], minlength=part.stop - part.start)
        return pd.Series(out)

    return of(text)


def judge(docs: DataFrame, trusted: DataFrame, order: int = ORDER, most_trusted: int = TRUSTED_DOCUMENTS,
          text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, lang, perplexity, threshold, keep`` of each document; perplexity is per byte.

    ``trusted`` lists ids (``doc_id``) of good documents.  The model learns
    from at most ``most_trusted`` of them, chosen by a hash of the id; the
    thresholds use all of them: ``MARGIN`` times the 0.99 quantile of their
    perplexity in each language, or in all languages together where fewer than
    ``LEAST_TRUSTED`` are known.  A null or empty text has no perplexity and
    is not kept; with no trusted text at all, everything else is.

    Model probabilities go to the documents in shards of bounded size, one
    after another, and a document's log probability is the sum over shards, so
    texts don't move.  Rows with the same id, language and text count once.
    """
    ids = trusted.select(F.col("doc_id").alias("_trusted_id")).where("_trusted_id is not null").distinct()
    chosen = ids.orderBy(F.xxhash64("_trusted_id"), "_trusted_id").limit(most_trusted)
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    learned = (docs.select(F.col(doc_id).alias("_id"), content.alias("text"))
               .join(F.broadcast(chosen), F.col("_id") == F.col("_trusted_id"), "left")
               .select("text", F.col("_trusted_id").isNotNull().alias("trusted")))
    grams = gram_probabilities(count_grams(learned, order).checkpoint(), order)
    shards = max(1, -(-grams.count() // SHARD_GRAMS))

    def parts() -> Iterator[DataFrame]:
        for s in range(shards):
            own = grams.where(F.pmod(F.xxhash64("gram"), F.lit(shards)) == s).toArrow().sort_by("gram")
            log = log_probability(content, own["gram"].to_numpy(), np.log10(own["p"].to_numpy()), order)
            yield docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(lang).alias("lang"), F.xxhash64(text).alias("hash"),
                              F.octet_length(text).alias("size"), log.alias("log"))

    # Equal rows give equal parts, so the mean is right for them too.
    size = F.col("size")
    scores = (stored(docs.sparkSession, "perplexity", parts(), "doc_id long, lang string, hash long, size int, log double")
              .groupBy("doc_id", "lang", "hash", "size").agg((F.avg("log") * shards).alias("total"))
              .select("doc_id", "lang", F.when(size > 0, F.pow(F.lit(10.0), -F.col("total") / size)).alias("perplexity")).checkpoint())
    known = scores.join(ids, F.col("doc_id") == F.col("_trusted_id"), "left_semi").where("perplexity is not null")
    limit = F.percentile_approx("perplexity", QUANTILE, 10_000) * MARGIN
    overall = known.agg(limit).first()[0]
    limits = (known.groupBy(F.col("lang").alias("_lang")).agg(limit.alias("_limit"), F.count("*").alias("_known"))
              .where(F.col("_known") >= LEAST_TRUSTED))
    return (scores.join(F.broadcast(limits), F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .withColumn("threshold", F.coalesce("_limit", F.lit(overall), F.lit(float("inf"))))
            .select("doc_id", "lang", "perplexity", "threshold",
                    F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias("keep")))
