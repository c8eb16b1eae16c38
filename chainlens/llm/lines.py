"""Remove lines that repeat, exactly or nearly, anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from chainlens.operators.components import connected_components

#: Bytes in a shingle; shorter lines are one shingle.
WIDTH = 8
LEAST_SIMILARITY = 0.8
#: A pair at similarity 0.8 shares a band with probability 0.992, at 0.9 with 0.99997.
BANDS, ROWS = 12, 5
BATCH_BYTES = 1 << 16
#: Shingles are ordered by their number in about so many lines, and so many of the most frequent ones are told apart.
ORDER_LINES, ORDER_SHINGLES = 1 << 17, 1 << 21
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def shingles(line: bytes) -> np.ndarray:
    """Each run of eight bytes as a number."""
    data = line.ljust(WIDTH, b"\0")
    return np.ndarray(len(data) - WIDTH + 1, "<u8", data, strides=(1,)).astype(np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * SPREAD
    return (values ^ values >> np.uint64(29)) * SPREAD


def signatures(lines: list[bytes]) -> np.ndarray:
    """A row of ``BANDS`` keys for each line; each joins the minima of ``ROWS`` hash functions."""
    factors = np.random.default_rng(11).integers(1, 1 << 63, (BANDS * ROWS, 2), np.uint64) | np.uint64(1)
    out = np.empty((len(lines), BANDS), np.uint64)
    start = 0
    while start < len(lines):
        parts, size, stop = [], 0, start
        while stop < len(lines) and (stop == start or size < BATCH_BYTES):
            parts.append(shingles(lines[stop]))
            size += len(parts[-1])
            stop += 1
        values, begins = mixed(np.concatenate(parts)), np.cumsum([0, *map(len, parts[:-1])])
        hashed, least = np.empty_like(values), np.empty((BANDS * ROWS, stop - start), np.uint64)
        for (a, b), low in zip(factors, least):
            np.multiply(values, a, out=hashed)
            np.minimum.reduceat(np.bitwise_xor(hashed, b, out=hashed), begins, out=low)
        keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], stop - start, axis=1)
        for row in range(ROWS):
            keys = mixed(keys ^ least[row::ROWS])
        out[start:stop] = keys.T
        start = stop
    return out


def shingle_set(line: bytes) -> np.ndarray:
    """The distinct shingles of a line in order."""
    found = np.sort(shingles(line))
    return found[np.append(True, found[1:] != found[:-1])]


def similarity(a: bytes, b: bytes) -> float:
    """Jaccard similarity of the lines' sets of shingles."""
    both = np.sort(np.concatenate((shingle_set(a), shingle_set(b))))
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared / (len(both) - shared)


def text_lines(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """``doc_id, line_no, line, hash`` of every line that isn't blank, without white space around it."""
    return (docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
            .withColumn("line", F.trim("line")).where("line != ''").withColumn("hash", F.xxhash64("line")))


def distinct_lines(docs: DataFrame, text: str, schema: str, described: Callable[[list[bytes], np.ndarray], pd.DataFrame]) -> DataFrame:
    """What ``described`` gives for the lines of each batch of texts and their hashes.

    A line comes once in a batch, so a very common one stays rare.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lines = list({line for t in frame["text"] for part in t.split(b"\n") if (line := part.strip(b" "))})
            hashes = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in lines), np.uint64, len(lines)).view(np.int64)
            yield described(lines, hashes)

    return docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")).mapInPandas(batches, schema)


def shared_buckets(docs: DataFrame, text: str) -> DataFrame:
    """``key, hash, last, low`` of every line that shares a band with another one.

    ``last`` and ``low`` are the hash before it and the smallest one in the band's bucket.
    """

    def bands(lines: list[bytes], hashes: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"key": signatures(lines).view(np.int64).ravel(), "hash": np.repeat(hashes, BANDS)})

    bucket = Window.partitionBy("key").orderBy("hash")
    whole = bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (distinct_lines(docs, text, "key long, hash long", bands)
            .select("key", "hash", F.lag("hash").over(bucket).alias("last"), F.first("hash").over(whole).alias("low"),
                    F.last("hash").over(whole).alias("high"))
            .where("low < high AND (last IS NULL OR last != hash)").drop("high"))


def few_lines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The frames in parts that are small enough to hold all shingles of."""
    for frame in frames:
        for start in range(0, len(frame), 500):
            yield frame.iloc[start:start + 500]


def frequent_shingles(lines: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in order and how many lines have them, counted in a bounded share of the lines."""

    def every(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in few_lines(frames):
            yield pd.DataFrame({"shingle": np.concatenate([shingle_set(line) for line in frame["line"]]).view(np.int64)})

    share = 1 + lines.count() // ORDER_LINES
    table = (lines.where(F.pmod(F.xxhash64("hash"), F.lit(share)) == 0).select("line").mapInPandas(every, "shingle long")
             .groupBy("shingle").count().where("count > 2").orderBy(F.desc("count"), "shingle").limit(ORDER_SHINGLES).toArrow())
    found, n = table["shingle"].to_numpy().view(np.uint64), table["count"].to_numpy()
    order = np.argsort(found)
    return found[order], n[order]


def rarest_shingles(lines: DataFrame) -> DataFrame:
    """``shingle, place, size, hash, component``: so many of each line's rarest shingles that similar lines share one.

    ``place`` counts them from the rarest.  The order is the same for all
    lines; how well it is known matters for the number of rows that meet, and
    not for the links.
    """
    frequent, n = frequent_shingles(lines)

    def rarest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in few_lines(frames):
            sets = [shingle_set(line) for line in frame["line"]]
            sizes = np.array([len(x) for x in sets])
            kept = sizes - np.ceil(LEAST_SIMILARITY * sizes - 1e-6).astype(int) + 1
            values = np.concatenate(sets)
            order = mixed(values) >> np.uint64(24)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
                order |= np.where(frequent[at] == values, np.minimum(n[at], (1 << 24) - 1), 0).astype(np.uint64) << np.uint64(40)
            ends = np.cumsum(sizes)
            first = [values[end - size:end][np.argsort(order[end - size:end], kind="stable")[:k]] for end, size, k in zip(ends, sizes, kept)]
            yield pd.DataFrame({
                "shingle": np.concatenate(first).view(np.int64), "place": np.concatenate([np.arange(k) for k in kept]),
                "size": np.repeat(sizes, kept), **{c: np.repeat(frame[c].to_numpy(), kept) for c in ("hash", "component")}})

    return lines.mapInPandas(rarest, "shingle long, place int, size int, hash long, component long")


def unlinked_pairs(buckets: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of lines that may be similar and share no component yet, among those whose buckets hold several components.

    Similar lines share one of their rarest shingles, and the shingles from there on suffice for the similarity.
    So lines around one common passage don't meet.
    """
    bucket = Window.partitionBy("key")
    apart = (buckets.join(groups, F.col("hash") == F.col("node"), "left")
             .select("key", "hash", F.coalesce("component", "hash").alias("component"))
             .withColumn("mixed", F.min("component").over(bucket) < F.max("component").over(bucket))
             .where("mixed").select("hash", "component").distinct().join(texts, "hash").checkpoint())
    rare = rarest_shingles(apart)
    shared = LEAST_SIMILARITY / (1 + LEAST_SIMILARITY) * (F.col("x.size") + F.col("y.size")) - 1e-6
    enough = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")) >= shared
    return (rare.alias("x").join(rare.alias("y"), "shingle").where((F.col("x.component") < F.col("y.component")) & enough)
            .select(F.col("x.hash").alias("a"), F.col("y.hash").alias("b")).distinct())


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose lines are similar."""

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(x, y) for x, y in zip(a, b)], dtype=float)

    both = (pairs.join(texts.select(F.col("hash").alias("a"), F.col("line").alias("line_a")), "a")
            .join(texts.select(F.col("hash").alias("b"), F.col("line").alias("line_b")), "b"))
    return both.where(compared("line_a", "line_b") >= LEAST_SIMILARITY).select("a", "b")


def similar_lines(docs: DataFrame, text: str) -> DataFrame:
    """``node, component`` of the hashes of lines that are linked to others.

    At first a line is compared with the smallest one in its bucket and with
    the one before it, which joins most copies of a line without pairing them
    all.  Then the lines of buckets that are still apart are compared where
    they share rare shingles, so no link between lines that share a band is lost.
    """
    buckets = shared_buckets(docs, text).checkpoint()

    texts = (distinct_lines(docs, text, "hash long, line binary", lambda lines, hashes: pd.DataFrame({"hash": hashes, "line": lines}))
             .join(buckets.select("hash").distinct(), "hash", "left_semi").groupBy("hash").agg(F.first("line").alias("line")).checkpoint())
    near = (buckets.select(F.col("hash").alias("a"), F.explode(F.array("last", "low")).alias("b")).where("a != b").distinct())
    groups = connected_components(verified(near, texts))
    return connected_components(groups.union(verified(unlinked_pairs(buckets, texts, groups), texts)))


def repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, line_no, kept_doc_id, kept_line_no`` of every line that repeats an earlier one.

    Lines are equal, or linked over lines whose sets of eight-byte shingles
    have a Jaccard similarity of 0.8 or more.  The first line of each
    component stays, by document and line number.  Line numbers count from 0
    between newlines; blank lines are left alone, and null texts have none.
    """
    groups = similar_lines(docs, text)
    lines = (text_lines(docs, text, doc_id).select("doc_id", "line_no", "hash")
             .join(groups, F.col("hash") == F.col("node"), "left")
             .select("doc_id", "line_no", F.coalesce("component", "hash").alias("family"))).checkpoint()
    first = (lines.groupBy(F.col("family").alias("of")).agg(F.min(F.struct("doc_id", "line_no")).alias("kept"), F.count("*").alias("n"))
             .where("n > 1"))
    return (lines.join(first, F.col("family") == F.col("of")).where(F.struct("doc_id", "line_no") != F.col("kept"))
            .select("doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no")))


def without_lines(docs: DataFrame, repeated: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents without the listed lines (``doc_id, line_no``)."""
    gone = repeated.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("line_no").alias("_gone"))
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_gone", i))
    return (docs.join(gone, F.col(doc_id) == F.col("_of"), "left")
            .withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
            .drop("_of", "_gone"))
