"""Ranked search for texts, with the terms dealt to owners that work one after another.

Documents are read once into shards of postings.  Every term has an owner, a
stage of the search.  A bundle of items starts out with empty accumulators for
each shard and passes all owners; each adds what its own terms contribute to
the documents' scores.  The last one picks the best documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from chainlens.llm.chat import Bytes
from chainlens.llm.pieces import cut
from chainlens.llm.stored import stored
from chainlens.session import fresh_subdir

OWNERS = 3
SHARD_DOCUMENTS = 4096
#: Items and terms in a bundle at most, but for a single longer item.
BUNDLE_ITEMS, BUNDLE_TERMS = 512, 1 << 17
#: How much a document's length counts, in percent.
LENGTH_SHARE = 75
TERM = np.ones(256, bool)
TERM[:128] = False
TERM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
POSTINGS = "shard long, owner int, term array<int>, doc array<int>, count array<long>"
BUNDLE = "shard long, item int, doc array<int>, score array<long>"
FOUND = "item_id long, rank int, doc_id long, score long"


def terms_of(texts: pa.Array) -> tuple[np.ndarray, pa.LargeStringArray]:
    """Where each text's terms begin, and all terms: runs of letters, digits and bytes outside ASCII."""
    texts = Bytes.of(texts)
    keep = TERM[texts.data]
    starts = keep.copy()
    starts[1:] &= ~keep[:-1]
    return cut(texts, keep, starts)


class Bundle:
    """Items with their terms, numbered in order; the items of each term and how often they hold it."""

    def __init__(self, items: list[tuple[int, Counter]]):
        self.ids = [i for i, _ in items]
        self.terms = sorted(set().union(*[c for _, c in items]))
        number = {t: n for n, t in enumerate(self.terms)}
        self.uses: list[list] = [[] for _ in self.terms]
        for k, (_, counts) in enumerate(items):
            for term, n in counts.items():
                self.uses[number[term]].append((k, n))

    @classmethod
    def read(cls, items: DataFrame, item_id: str, text: str) -> Iterator[Bundle]:
        held, size = [], 0
        whole = (items.where(F.col(item_id).isNotNull()).groupBy(F.col(item_id).cast("long").alias("id"))
                 .agg(F.array_join(F.array_sort(F.collect_set(text)), "\n").alias("text")))
        for row in whole.orderBy("id").toLocalIterator():
            counts = Counter(terms_of(pa.array([row["text"]], pa.string()))[1].to_pylist())
            if held and (len(held) == BUNDLE_ITEMS or size + len(counts) > BUNDLE_TERMS):
                yield cls(held)
                held, size = [], 0
            if counts:
                held.append((row["id"], counts))
                size += len(counts)
        if held:
            yield cls(held)


def postings(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Shards of documents: for each owner the places of its terms, and a row of lengths and ids.

    That row's owner is -1; ``doc`` has the documents' lengths in terms and ``count`` their ids.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, shard = pa.array(terms, pa.large_string()), TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), SHARD_DOCUMENTS):
                part = batch.slice(at, SHARD_DOCUMENTS)
                offsets, found = terms_of(part["text"])
                lengths = np.diff(offsets)
                ids = pc.index_in(found, values).fill_null(-1).to_numpy()
                known = np.flatnonzero(ids >= 0)
                places = np.repeat(np.arange(len(part)), lengths)[known]
                codes, counts = np.unique(ids[known].astype(np.int64) * len(part) + places, return_counts=True)
                term, doc = codes // len(part), codes % len(part)
                yield row(shard, -1, [], lengths, part["doc_id"].to_numpy())
                for owner in range(OWNERS):
                    own = term % OWNERS == owner
                    yield row(shard, owner, term[own], doc[own], counts[own])
                shard += 1

    def row(shard: int, owner: int, *lists) -> pa.RecordBatch:
        kinds = (pa.int32(), pa.int32(), pa.int64())
        columns = [pa.ListArray.from_arrays([0, len(x)], pa.array(x, k)) for x, k in zip(lists, kinds)]
        return pa.record_batch([pa.array([shard]), pa.array([owner], pa.int32()), *columns], ["shard", "owner", "term", "doc", "count"])

    return docs.mapInArrow(read, POSTINGS)


def _lists(table: pa.Table, k: int, *names: str) -> list[np.ndarray]:
    return [table[n].chunk(0).slice(k, 1).flatten().to_numpy() for n in names]


def rank(docs: DataFrame, items: DataFrame, k: int = 10, text: str = "text", doc_id: str = "doc_id",
         item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores above zero for each item.

    Terms are runs of ASCII letters and digits and of any other characters,
    A-Z in lower case.  A term counts by its rarity, damped by its repeats in
    a document and by the document's length, in whole numbers throughout; an
    item that repeats a term counts it again.  Equal scores go to the smaller
    document id.  Null texts have no terms, rows without an id take no part,
    and rows with the same item id make up one item.

    Items are taken in bundles of bounded size.  A shard has a bounded number
    of documents, so a bundle's accumulators for it fit in memory.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def results() -> Iterator[DataFrame]:
        for bundle in Bundle.read(items, item_id, item_text):
            folder = fresh_subdir(spark, "postings")
            postings(docs, bundle.terms).write.partitionBy("owner").parquet(folder)
            yield _search(lambda: spark.read.schema(POSTINGS).parquet(folder), bundle, k)

    return stored(spark, "ranked", results(), FOUND)


def _search(places: Callable[[], DataFrame], bundle: Bundle, k: int) -> DataFrame:
    shards = places().where("owner = -1").select("shard", F.lit(-1).alias("item"), "doc", F.col("count").alias("score"))
    held, all_terms = shards.select(F.explode("doc").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    spread = dict(places().where("owner >= 0").select(F.explode("term").alias("term")).groupBy("term").count().collect())
    weights = {t: math.floor(1000 * math.log((2 * held + 2) / (2 * n + 1))) for t, n in spread.items()}

    found = shards
    for owner in range(OWNERS):
        own = {t: (w, *np.array(bundle.uses[t]).T) for t, w in weights.items() if t % OWNERS == owner}
        stage = _stage(own, len(bundle.ids), held, all_terms, (bundle.ids, k) if owner == OWNERS - 1 else None)
        found = (found.groupBy("shard").cogroup(places().where(F.col("owner") == owner).groupBy("shard"))
                 .applyInArrow(stage, BUNDLE if owner < OWNERS - 1 else "item_id long, doc_id long, score long"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _stage(own: dict, items: int, held: int, all_terms: int, last: tuple | None):
    """An owner's work on a shard: add its terms to the bundle's accumulators, and at the end pick documents."""

    def add(bundles: pa.Table, places: pa.Table) -> pa.Table:
        bundles, places = bundles.combine_chunks(), places.combine_chunks()
        shard, numbers = bundles["shard"][0].as_py(), bundles["item"].to_pylist()
        lengths, doc_ids = _lists(bundles, numbers.index(-1), "doc", "score")
        sums = np.zeros((items, len(lengths)), np.int64)
        for at, item in enumerate(numbers):
            if item >= 0:
                doc, score = _lists(bundles, at, "doc", "score")
                sums[item, doc] = score
        damp = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths.astype(np.int64) * held // max(1, all_terms)
        for at in range(len(places)):
            term, doc, count = _lists(places, at, "term", "doc", "count")
            gain = 10 ** 9 * count // (1000 * count + 8 * damp[doc])
            cuts = np.flatnonzero(np.diff(term, prepend=-1, append=-1)) if len(term) else []
            for a, b in zip(cuts, cuts[1:]):
                weight, users, uses = own[int(term[a])]
                sums[users[:, None], doc[a:b]] += uses[:, None] * (weight * gain[a:b])
        return picked(sums, doc_ids) if last else carried(shard, sums, lengths, doc_ids)

    def carried(shard: int, sums: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray) -> pa.Table:
        """Accumulators above zero, a row for each item, and the row of lengths and ids."""
        item, doc = np.nonzero(sums)
        present, starts = np.unique(item, return_index=True)
        bounds = np.concatenate(([0], len(lengths) + np.append(starts, len(item)))).astype(np.int32)
        return pa.table({
            "shard": np.full(len(present) + 1, shard), "item": np.append(-1, present).astype(np.int32),
            "doc": pa.ListArray.from_arrays(bounds, np.concatenate([lengths, doc]).astype(np.int32)),
            "score": pa.ListArray.from_arrays(bounds, np.concatenate([doc_ids, sums[item, doc]]))})

    def picked(sums: np.ndarray, doc_ids: np.ndarray) -> pa.Table:
        ids, k = last
        least = np.maximum(1, np.partition(sums, -k, axis=1)[:, -k] if sums.shape[1] > k else 0)
        item, doc = np.nonzero(sums >= np.broadcast_to(least, items)[:, None])
        score, found = sums[item, doc], doc_ids[doc]
        order = np.lexsort((found, -score, item))
        order = order[np.arange(len(order)) - np.searchsorted(item, item) < k]
        return pa.table({"item_id": np.array(ids, np.int64)[item[order]], "doc_id": found[order], "score": score[order]})

    return add
