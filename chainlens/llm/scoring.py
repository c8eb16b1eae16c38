"""Language-model scores from a hierarchical Pitman-Yor process.

Words are drawn in a hierarchy of Chinese restaurants.  A document is a
restaurant of its own.  Its tables ask for a word in the restaurant of their
context, the word before them, and every word of the corpus has one.  All
contexts share the corpus restaurant as their parent.  A table opened there
asks for a new word, which is spelled byte by byte in restaurants whose
contexts are the bytes before, each sharing the next shorter context's
restaurant as its parent.  So any word has a probability, known or not, and
all of them add up to one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from chainlens.llm.chat import Bytes
from chainlens.llm.grams import gram_ids
from chainlens.session import fresh_subdir, shuffles_removed

CHUNK_TOKENS = 1 << 21
#: So few documents are split into words at once, so that a chunk doesn't grow far beyond its tokens.
BATCH_ROWS = 256
STRENGTH = 1.0
DISCOUNT = 0.8
#: Spelling contexts are two bytes long, so at most 256 ** 3 grams go to every task.
SPELLING_ORDER = 3
DOCUMENT_DISCOUNT, DOCUMENT_STRENGTH = 0.8, 200.0
BURN_IN, SAMPLES = 2, 3
SPELLING_SWEEPS = 3
#: Tokens whose contexts are seated in one task, about; more common contexts are split over several.
BUCKET_TOKENS = 1 << 20
#: Words with more than this share of all tokens have their probabilities sent to every task; others' travel with their pairs.
FREQUENT = 1 << 18
#: Ends a spelled word; words hold no space.
SPACE = 32
#: Numbers travel as packed numpy arrays, which the JVM passes on in one piece.
CHUNKS = "chunk long, doc_id long, held_out boolean, ids binary, word string, id int"
REQUESTS = "chunk long, bucket long, before binary, after binary, n binary, p binary"
SEATS = "chunk long, bucket long, customers binary, tables binary, opened binary, context long, share double"


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Where each text's tokens begin, and all tokens: words with A-Z in lower case, then an empty string."""
    texts = pc.ascii_ltrim_whitespace(pc.ascii_lower(texts.fill_null("")))
    closed = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(texts, "", " "))
    lists = pc.ascii_split_whitespace(closed)
    return lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten()


class Chunk:
    """Neighbouring documents with about ``CHUNK_TOKENS`` tokens, numbered by distinct word.

    Words cross the network once per chunk and not once per use.
    """

    def __init__(self, number: int, held: list):
        self.number, self.batches = number, [h[0] for h in held]
        encoded = pa.chunked_array([h[2] for h in held]).combine_chunks().dictionary_encode()
        self.words, self.ids = encoded.dictionary, encoded.indices.to_numpy()
        self.offsets = np.concatenate([[0], *[h[1][1:] - h[1][0] for h in held]]).astype(np.int64)
        for k, start in enumerate(np.cumsum([len(h[2]) for h in held])[:-1]):
            first = 1 + sum(len(b) for b in self.batches[:k + 1])
            self.offsets[first:first + len(self.batches[k + 1])] += start
        held_out = np.concatenate([b["held_out"].to_numpy(zero_copy_only=False) for b in self.batches]).astype(bool)
        self.learned = np.repeat(~held_out, np.diff(self.offsets))

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in (b.slice(k, BATCH_ROWS) for b in batches for k in range(0, len(b), BATCH_ROWS)):
            held.append((batch, *tokens_of(batch["text"])))
            size += len(held[-1][2])
            if size >= CHUNK_TOKENS:
                yield cls(number, held)
                number, held, size = number + 1, [], 0
        if size:
            yield cls(number, held)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, c``: every token of ``text`` and how often it occurs outside the held-out rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in Chunk.read(batches):
            n = np.bincount(chunk.ids[chunk.learned], minlength=len(chunk.words))
            yield pa.record_batch({"word": chunk.words, "n": n})

    return docs.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("c"))


def split_chunks(docs: DataFrame) -> DataFrame:
    """Documents as word numbers, and the words of each chunk."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in Chunk.read(batches):
            start = 0
            for batch in chunk.batches:
                own = chunk.offsets[start:start + len(batch) + 1]
                lists = pa.array(packed(chunk.ids[own[0]:own[-1]].astype(np.int32), own[:-1] - own[0]), pa.binary())
                yield rows(len(batch), chunk.number, doc_id=batch["doc_id"], held_out=batch["held_out"], ids=lists)
                start += len(batch)
            yield rows(len(chunk.words), chunk.number, word=chunk.words, id=np.arange(len(chunk.words), dtype=np.int32))

    def rows(size: int, chunk: int, **columns) -> pa.RecordBatch:
        kinds = {"doc_id": pa.int64(), "held_out": pa.bool_(), "ids": pa.binary(), "word": pa.string(), "id": pa.int32()}
        return pa.record_batch({"chunk": np.full(size, chunk), **{
            c: columns[c] if c in columns else pa.nulls(size, kind) for c, kind in kinds.items()}})

    return docs.mapInArrow(split, CHUNKS)


class Level:
    """Restaurants of all contexts of one length: their grams' customers and tables.

    Where only a part of a restaurant is here, ``parts`` says how many times
    its customers the whole has; its tables are taken to be as many times more.
    """

    parts: np.ndarray | float = 1.0

    def __init__(self, grams: np.ndarray, base: int, size: int):
        self.grams = grams
        self.places, self.at = np.unique(grams // base, return_inverse=True)
        self.shorter, self.up = np.unique(grams % base ** (size - 1), return_inverse=True)
        self.opened = np.zeros(len(self.places))

    def seat(self, customers: np.ndarray, parent: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Reseat all customers given the parents' probabilities; returns the parents' customers."""
        tables = seat(customers, (STRENGTH + DISCOUNT * (self.opened * self.parts)[self.at]) * parent[self.up], DISCOUNT, rng)
        self.tables, self.sure, self.total = tables, customers - DISCOUNT * tables, np.bincount(self.at, weights=customers)
        self.opened = np.bincount(self.at, weights=tables)
        return np.bincount(self.up, weights=tables).astype(np.int64)

    def predictive(self, parent: np.ndarray) -> np.ndarray:
        """The probability of each gram's dish in its context."""
        return (self.sure + (STRENGTH + DISCOUNT * self.opened[self.at]) * parent[self.up]) / (STRENGTH + self.total[self.at])


class Restaurants:
    """Restaurants of all contexts, sharing the next shorter context's restaurant as parent.

    A gram packs a context and a dish, each a digit in ``base``; ``counts`` are
    the customers of the longest contexts, and the tables of every level are
    the customers of the next.  Seats are sampled by Gibbs: each sweep reseats
    all levels, where a new table weighs by its dish's probability in the
    parent restaurant; the first one knows no parents and takes all dishes
    as equally likely.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int, base: int, rng: np.random.Generator):
        self.levels, self.base = [], base
        for size in range(order, 0, -1):
            self.levels.append(Level(grams, base, size))
            grams = self.levels[-1].shorter
        parents = [np.full(len(level.shorter), 1 / base) for level in self.levels]
        for _ in range(SPELLING_SWEEPS):
            customers = counts
            for level, parent in zip(self.levels, parents):
                customers = level.seat(customers, parent, rng)
            for k in reversed(range(1, order)):
                parents[k - 1] = self.levels[k].predictive(parents[k])

    def probability(self, grams: np.ndarray) -> np.ndarray:
        """The predictive probability of each gram's dish in its context."""
        p = np.full(len(grams), 1 / self.base)
        for size, level in enumerate(reversed(self.levels), 1):
            own = grams % self.base ** size
            spare = STRENGTH + DISCOUNT * looked_up(level.places, level.opened, own // self.base)
            p = (looked_up(level.grams, level.sure, own) + spare * p) / (STRENGTH + looked_up(level.places, level.total, own // self.base))
        return p


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


def spelled(words: Bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct grams, the gram of each byte and closing space, and the word it belongs to."""
    pad = SPELLING_ORDER - 1
    data = np.full(len(words.data) + pad * (len(words.lengths) + 1), SPACE, np.uint8)
    owner = np.repeat(np.arange(len(words.lengths)), words.lengths)
    data[np.arange(len(words.data)) + pad * (owner + 1)] = words.data
    grams, ids = gram_ids(data, SPELLING_ORDER)
    owner = np.repeat(np.arange(len(words.lengths)), words.lengths + 1)
    return grams, ids[np.arange(len(owner)) + owner * (pad - 1)], owner


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Sample how many tables each word's customers take, seating them one after another.

    ``pull`` is the weight of a new table.  Once many sit, the next ones are
    drawn together, up to a sixteenth of those seated.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    seated, left = 1, np.flatnonzero(customers > 1)
    while len(left):
        step = np.minimum(max(1, seated // 16), customers[left] - seated)
        chance = pull[left] / (pull[left] + seated - discount * tables[left])
        tables[left] += rng.binomial(step, chance)
        seated += max(1, seated // 16)
        left = left[customers[left] > seated]
    return tables


class Sample:
    """One state of the corpus restaurant: total customers, tables, and the spelling below."""

    def __init__(self, seed: int, customers: int, tables: int, discount: float, spelling: Restaurants | None):
        self.seed, self.customers, self.tables, self.discount, self.spelling = seed, customers, tables, discount, spelling

    def reseat(self, words: Bytes, counts: np.ndarray, part: int) -> tuple:
        """Tables per word given the other words' tables, the log of the words' spelling probability, and their grams."""
        grams, ids, owner = spelled(words)
        p = self.spelling.probability(grams) if self.spelling else np.full(len(grams), 1 / 256)
        base = np.bincount(owner, weights=np.log(p)[ids], minlength=len(counts))
        pull = (STRENGTH + self.discount * self.tables) * np.exp(base)
        tables = seat(counts, pull, self.discount, np.random.default_rng([self.seed, part]))
        return tables, base, (grams, ids, owner)

    def predictive(self, counts: np.ndarray, tables: np.ndarray, base: np.ndarray) -> np.ndarray:
        """The log of each word's probability; any word's is finite, however long the word."""
        sure = np.maximum(counts - self.discount * tables, 0)
        return log_sum(sure, STRENGTH + self.discount * self.tables, base) - np.log(STRENGTH + self.customers)


def log_sum(sure: np.ndarray, spare: np.ndarray | float, logs: np.ndarray) -> np.ndarray:
    """The log of ``sure + spare * exp(logs)``."""
    known = np.log(sure, out=np.full(len(logs), -np.inf), where=sure > 0)
    return np.logaddexp(known, np.log(spare) + logs)


def sorted_pairs(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The ``gram`` and ``n`` columns of a bounded table, by gram."""
    table = counts.select("gram", "n").toArrow().sort_by("gram")
    return table["gram"].to_numpy(), table["n"].to_numpy()


def gibbs_sweep(vocabulary: DataFrame, state: Sample) -> Sample:
    """Reseat every word's customers once and learn the spelling of the tables' words.

    Tasks return the counts of byte grams; the last row of each batch counts its tables.
    """

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 20
        for k, batch in enumerate(batches):
            tables, _, (grams, ids, owner) = state.reseat(Bytes.of(batch["word"]), batch["c"].to_numpy(), part + k)
            n = np.bincount(ids, weights=tables[owner], minlength=len(grams)).astype(np.int64)
            yield pa.record_batch({"gram": np.append(grams, -1), "n": np.append(n, tables.sum())})

    counts = vocabulary.mapInArrow(sweep, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where("n > 0")
    grams, n = sorted_pairs(counts)
    rng = np.random.default_rng(state.seed)
    spelling = Restaurants(grams[grams >= 0], n[grams >= 0], SPELLING_ORDER, 256, rng)
    return Sample(state.seed + 1, state.customers, int(n[grams < 0].sum()), state.discount, spelling)


def word_probabilities(vocabulary: DataFrame) -> DataFrame:
    """``word, c, log_p``: the log of each word's predictive probability in the corpus restaurant, averaged over samples."""
    total, types, once, twice = vocabulary.agg(
        F.coalesce(F.sum("c"), F.lit(0)), *[F.count_if(F.expr(e)) for e in ("c > 0", "c = 1", "c = 2")]).first()
    state = Sample(1, total, types, min(0.95, max(0.05, once / max(1, once + 2 * twice))), None)
    samples = []
    for _ in range(BURN_IN + SAMPLES):
        state = gibbs_sweep(vocabulary, state)
        samples = (samples + [state])[-SAMPLES:]

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 20
        for k, batch in enumerate(batches):
            words, counts, logs = Bytes.of(batch["word"]), batch["c"].to_numpy(), -np.inf
            for state in samples:
                tables, base, _ = state.reseat(words, counts, part + k)
                logs = np.logaddexp(logs, state.predictive(counts, tables, base) - np.log(len(samples)))
            yield pa.record_batch({"word": batch["word"], "c": counts, "log_p": logs})

    return vocabulary.mapInArrow(average, "word string, c long, log_p double")


def packed(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """Each part of ``values`` compressed, after its length: first the lowest byte of every number, then the next.

    Most numbers are small, so most of their higher bytes are zero and take next to no space.
    """
    return [len(part).to_bytes(4, "little") + pa.compress(part.view(np.uint8).reshape(len(part), -1).T.tobytes(), "zstd", asbytes=True)
            if len(part) else b"" for part in np.split(values, starts[1:])]


def unpacked(parts: Iterable[bytes], kind: type) -> np.ndarray:
    size, found = np.dtype(kind).itemsize, [np.empty(0, kind)]
    for part in filter(None, parts):
        data = pa.decompress(part[4:], size * int.from_bytes(part[:4], "little"), "zstd")
        found.append(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel())
    return np.concatenate(found)


def numbered(words: DataFrame) -> DataFrame:
    """Add ``row``, from which ``word_number`` makes a word's number: the more frequent, the smaller, about."""
    return words.sortWithinPartitions(F.desc("c")).withColumn("row", F.monotonically_increasing_id())


def word_number(parts: int) -> Column:
    """Takes the first words of all ``parts`` in turn, then the second ones, and so on."""
    return F.expr(f"(row & {(1 << 33) - 1}) * {parts} + shiftright(row, 33)")


class Contexts:
    """The restaurants of all contexts, dealt over ``buckets`` tasks.

    ``frequent`` holds the number, customers and probability of frequent words.
    Contexts with more than ``bucket_tokens`` customers, at most one for every
    so many tokens of the corpus, are split by the words they serve.
    """

    def __init__(self, total: int, frequent: pd.DataFrame, bucket_tokens: int):
        self.buckets, self.bucket_tokens = 1 + total // bucket_tokens, bucket_tokens
        frequent = frequent.sort_values("key")
        self.keys, self.p = frequent["key"].to_numpy(np.int64), frequent["p"].to_numpy(np.float64)
        common = frequent[frequent["c"] > bucket_tokens]
        self.common, self.customers = common["key"].to_numpy(np.int64), common["c"].to_numpy(np.float64)

    def pairs(self, ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """The distinct words before and after in a chunk, by bucket and number, their buckets, and each token's pair.

        Every document ends with the same token, which is also the context of the next one's first word.
        """
        order, place = ranks(keys)
        ids = place[ids]
        codes, at = distinct(np.roll(ids, 1).astype(np.int64) * len(keys) + ids)
        before, after = (order[k] for k in np.divmod(codes, len(keys)))
        parts = 1 + looked_up(self.common, self.customers, keys).astype(np.int64)[before] // self.bucket_tokens
        bucket = (keys[before] % self.buckets + keys[after] % parts) % self.buckets
        order, place = ranks(bucket)
        return before[order], after[order], bucket[order], place[at]

    def request(self, ids: np.ndarray, learned: np.ndarray, keys: np.ndarray, p: np.ndarray) -> dict[str, list]:
        """What a chunk asks of each bucket: its pairs, their customers, and the probabilities of words that aren't frequent."""
        before, after, bucket, at = self.pairs(ids, keys)
        asked, starts = np.unique(bucket, return_index=True)
        n = np.bincount(at, weights=learned, minlength=len(before)).astype(np.int32)
        p = np.where(np.isin(keys, self.keys), 0, p).astype(np.float32)
        gaps = np.diff(keys[before], prepend=0)
        gaps[starts] = keys[before[starts]]
        return {"bucket": asked, **{name: packed(values, starts) for name, values in {
            "before": gaps, "after": keys[after], "n": n, "p": p[after]}.items()}}

    def seated(self, asked: pd.DataFrame) -> pd.DataFrame:
        """Seat the customers of one bucket's contexts by Gibbs and answer every chunk in its own order."""
        asked = asked.sort_values("chunk")
        before = np.concatenate([np.cumsum(unpacked([part], np.int64)) for part in asked["before"]])
        after, n, p = (unpacked(asked[k], kind) for k, kind in (("after", np.int64), ("n", np.int32), ("p", np.float32)))
        starts = np.cumsum([0, *asked["n"].map(lambda part: int.from_bytes(part[:4], "little"))])[:-1]
        begins = run_starts(before, starts)
        contexts, before = np.unique(before, return_inverse=True)
        words, first, after = np.unique(after, return_index=True, return_inverse=True)
        grams, at = np.unique(before * len(words) + after, return_inverse=True)
        customers, parent = np.bincount(at, weights=n).astype(np.int64), p[first] + looked_up(self.keys, self.p, words)
        level = Level(grams, len(words), 2)
        whole = looked_up(self.common, self.customers, contexts)
        level.parts = np.maximum(whole / np.maximum(np.bincount(level.at, weights=customers), 1), 1)
        rng, tables, opened = np.random.default_rng(int(asked["bucket"].iloc[0])), 0, 0
        for sweep in range(BURN_IN + SAMPLES):
            level.seat(customers, parent, rng)
            if sweep >= BURN_IN:
                tables, opened = tables + level.tables, opened + level.opened.astype(np.int64)
        answers = pd.DataFrame({"chunk": asked["chunk"].to_numpy(), "bucket": asked["bucket"].to_numpy(),
                                "customers": packed(customers[at], starts), "tables": packed(tables[at], starts),
                                "opened": packed(opened[before[begins]], np.searchsorted(begins, starts))})
        split = whole > 0
        shares = pd.DataFrame({"context": contexts[split], "share": opened[split] / SAMPLES})
        return pd.concat([answers.assign(context=0, share=0.0),
                          shares.assign(chunk=-1, bucket=-1, customers=None, tables=None, opened=None)])


def ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the values, and each one's place in it."""
    order = np.argsort(values, kind="stable").astype(np.int32)
    place = np.empty_like(order)
    place[order] = np.arange(len(order), dtype=np.int32)
    return order, place


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values and each value's place among them, in half the memory that ``np.unique`` takes."""
    order = np.argsort(values)
    values = values[order]
    new = np.append(True, values[1:] != values[:-1])
    at = np.empty(len(values), np.int32)
    at[order] = np.cumsum(new, dtype=np.int32) - 1
    return values[new], at


def run_starts(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins; none goes on over the given ``starts``."""
    new = np.diff(values, prepend=0) != 0
    new[starts] = True
    return np.flatnonzero(new)


def document_score(ids: np.ndarray, logs: np.ndarray) -> float:
    """The log10 probability of a document's tokens in order.

    ``logs`` has the natural log of each token's probability in its context.  The document's own
    restaurant has a table for each word it has seen, and asks there for others.
    """
    order = np.argsort(ids, kind="stable")
    runs = np.flatnonzero(np.concatenate(([True], np.diff(ids[order]) > 0)))
    before = np.empty(len(ids))
    before[order] = np.arange(len(ids)) - np.repeat(runs, np.diff(np.append(runs, len(ids))))
    tables = np.concatenate(([0], np.cumsum(before == 0)[:-1]))
    own = np.where(before > 0, before - DOCUMENT_DISCOUNT, 0)
    spare = DOCUMENT_STRENGTH + DOCUMENT_DISCOUNT * tables
    found = log_sum(own, spare, logs) - np.log(DOCUMENT_STRENGTH + np.arange(len(ids)))
    return float(found.sum() / np.log(10))


def score_documents(docs: DataFrame, held_out: str, text: str = "text", doc_id: str = "doc_id",
                    bucket_tokens: int = BUCKET_TOKENS) -> DataFrame:
    """Score every document with a model learned from those that aren't ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Tokens are words between ASCII white space, A-Z in lower case,
    and one end per document; a null text has the end alone.  ``n_known``
    counts tokens seen in training, ``base_score`` is a smoothed unigram
    model's log10 probability and ``score`` this model's.  Chunks, words and
    seats are written to the cluster's shared folder.
    """
    spark, folder = docs.sparkSession, fresh_subdir(docs.sparkSession, "scoring")

    def stored(df: DataFrame, name: str) -> DataFrame:
        with shuffles_removed(spark):
            df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    vocabulary = stored(word_counts(docs), "vocabulary")
    total, types = vocabulary.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    known = stored(numbered(word_probabilities(vocabulary)), "known")
    parts = known.agg(F.coalesce(F.max(F.shiftright("row", 33)), F.lit(0)) + 1).first()[0]
    known = known.select(F.col("word").alias("known_word"), "c", "log_p", word_number(parts).alias("key"))
    frequent = known.where(F.col("c") > min(bucket_tokens, total // FREQUENT)).select("key", "c", F.exp("log_p").alias("p"))
    contexts = Contexts(total, frequent.toPandas(), bucket_tokens)

    chunks = stored(split_chunks(docs), "chunks")
    texts = chunks.where("ids is not null").select("chunk", "doc_id", "held_out", "ids")
    answers = stored(chunks.where("word is not null").select(F.col("chunk").alias("to_chunk"), "id", "word")
                     .join(known, F.col("word") == F.col("known_word")).select("to_chunk", "id", "c", "log_p", "key"), "answers")

    def ask(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("id")
        ids = own["ids"].map(lambda data: unpacked([data], np.int32))
        learned = np.repeat(~own["held_out"].to_numpy(bool), ids.map(len))
        asked = contexts.request(np.concatenate(ids.to_numpy()), learned, answers["key"].to_numpy(), np.exp(answers["log_p"].to_numpy()))
        return pd.DataFrame({"chunk": own["chunk"].iloc[0], **asked})

    requests = texts.groupBy("chunk").cogroup(answers.groupBy("to_chunk")).applyInPandas(ask, REQUESTS)
    seats = stored(requests.groupBy("bucket").applyInPandas(lambda asked: contexts.seated(asked), SEATS), "seats")
    shares = seats.where("chunk < 0").groupBy("context").agg(F.sum("share").alias("opened")).orderBy("context").toPandas()
    split, opened = shares["context"].to_numpy(np.int64), shares["opened"].to_numpy(np.float64)

    def score(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        ids = own["ids"].map(lambda data: unpacked([data], np.int32))
        seats = answers[answers["id"] < 0].sort_values("bucket")
        answers = answers[answers["id"] >= 0].sort_values("id")
        c, logs, keys = (answers[k].to_numpy() for k in ("c", "log_p", "key"))
        before, after, bucket, at = contexts.pairs(np.concatenate(ids.to_numpy()), keys)
        customers, tables, seen = (unpacked(seats[k], np.int64) for k in ("customers", "tables", "opened"))
        sure = customers - DISCOUNT * tables / SAMPLES
        begins = run_starts(before, np.unique(bucket, return_index=True)[1])
        tables = np.repeat(seen / SAMPLES, np.diff(begins, append=len(before)))
        tables = np.where(np.isin(keys, split)[before], looked_up(split, opened, keys)[before], tables)
        found = log_sum(sure, STRENGTH + DISCOUNT * tables, logs[after]) - np.log(STRENGTH + c[before])
        base = np.log10((c + 0.1) / (total + 0.1 * (types + 1)))
        ends = np.cumsum(ids.map(len))[:-1]
        return pd.DataFrame({
            "doc_id": own["doc_id"], "held_out": own["held_out"], "n_tokens": ids.map(len),
            "n_known": [int((c[i] > 0).sum()) for i in ids], "train_tokens": total,
            "base_score": [float(base[i].sum()) for i in ids],
            "score": [document_score(i, x) for i, x in zip(ids, np.split(found[at], ends))]})

    told = answers.unionByName(
        seats.where("chunk >= 0").select(F.col("chunk").alias("to_chunk"), F.lit(-1).alias("id"), "bucket", "customers", "tables", "opened"),
        allowMissingColumns=True)
    return texts.groupBy("chunk").cogroup(told.groupBy("to_chunk")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
