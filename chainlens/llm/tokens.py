"""A corpus as token ids in wavelet-matrix files.

Documents are sorted by id and cut into shards.  Each shard is one compressed
file: an Arrow file with the documents' ids and ends and a wavelet matrix of
the tokens, in which single tokens can be read, counted and looked up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from chainlens.llm.chat import Bytes
from chainlens.llm.pieces import cut
from chainlens.llm.wavelet import WaveletMatrix
from chainlens.session import fresh_subdir

#: Text in one shard, but for a longer document, which has a shard of its own.
SHARD_BYTES = 1 << 24
#: Pieces that are encoded in one call.
CALL = 128
SPACE, LETTER, SIGN, DIGIT, OTHER = range(5)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[33:127] = SIGN
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
KINDS[48:58] = DIGIT
KINDS[ord("'")] = OTHER
KINDS[[9, 10, 11, 12, 13, 32]] = SPACE
SHARDS = "file string, task long, before long, documents long, tokens long"


class Encoder:
    """Encodes each distinct piece of a batch once.

    Made for tokenizers that ignore case and white space and never join
    letters, digits and signs in a token.  Bytes outside ASCII, apostrophes
    and the tokenizer's own control strings stay with what is around them, so
    the ids are those of the whole text.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        suffix = json.loads(definition)["model"].get("end_of_word_suffix") or None
        vocabulary = self.tokenizer.get_vocab()
        self.controls = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def pieces(self, texts: Bytes) -> tuple[np.ndarray, pa.LargeStringArray]:
        kind = KINDS[texts.data]
        before = np.concatenate(([SPACE], kind[:-1])).astype(np.uint8)[:len(kind)]
        starts = ((kind != before) | (kind == DIGIT)) & (kind != OTHER) & (before != OTHER) | (before == SPACE)
        content = texts.data.tobytes() if self.controls else b""
        for control in self.controls:
            at = content.find(control)
            while at >= 0:
                starts[at + 1:at + len(control)] = False
                at = content.find(control, at + 1)
        return cut(texts, kind != SPACE, starts)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces, and how many each one has.

        Plain pieces are encoded together; a token that ends a word tells them apart.
        """
        plain = np.fromiter((p.isalpha() or p.isascii() and "'" not in p for p in pieces), bool, len(pieces))
        groups = [g for at in np.array_split(np.flatnonzero(plain), range(CALL, int(plain.sum()), CALL)) if len(g := at)]
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        alone = [np.flatnonzero(~plain)]
        for group, ids in zip(groups, self._ids([" ".join([pieces[i] for i in g]) for g in groups])):
            ids = np.array(ids, np.uint32)
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(group) and ends[-1] == len(ids):
                found.append((group, np.diff(ends, prepend=0), ids))
            else:
                alone.append(group)
        alone = np.concatenate(alone)
        single = self._ids([pieces[i] for i in alone])
        found.append((alone, np.array([len(i) for i in single], np.int64), np.array([x for i in single for x in i], np.uint32)))
        order, sizes, ids = (np.concatenate([f[k] for f in found]) for k in range(3))
        lengths = np.zeros(len(pieces), np.int64)
        lengths[order] = sizes
        starts = np.empty(len(pieces), np.int64)
        starts[order] = np.cumsum(sizes) - sizes
        return ids[spread(starts, lengths)], lengths

    def documents(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, each closed by ``end``, and where each text stops."""
        offsets, pieces = self.pieces(Bytes.of(texts))
        encoded = pieces.dictionary_encode()
        ids, lengths = self.encode(encoded.dictionary.to_pylist())
        uses = encoded.indices.to_numpy()
        sizes = lengths[uses]
        stops = np.concatenate(([0], np.cumsum(sizes)))[offsets[1:]] + np.arange(1, len(texts) + 1)
        out = np.full(sizes.sum() + len(texts), end, np.uint32)
        inside = np.ones(len(out), bool)
        inside[stops - 1] = False
        out[np.flatnonzero(inside)] = ids[spread((np.cumsum(lengths) - lengths)[uses], sizes)]
        return out, stops


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of runs that begin at ``starts``, one run after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class TokenShard:
    """One file of tokens: ``doc_ids``, where each document ``stops``, and the ``tokens`` as a wavelet matrix."""

    def __init__(self, doc_ids: pa.Array, stops: np.ndarray, tokens: WaveletMatrix):
        self.doc_ids, self.stops, self.tokens = doc_ids, stops, tokens

    def write(self, file: str) -> None:
        parts = {"doc_id": self.doc_ids, "stop": self.stops, "size": [self.tokens.size, len(self.tokens.planes)],
                 "plane": self.tokens.planes.ravel(), "rank": self.tokens.ranks.ravel()}
        row = pa.record_batch({k: pa.ListArray.from_arrays([0, len(v)], pa.array(v)) for k, v in parts.items()})
        system, path = FileSystem.from_uri(file)
        with system.open_output_stream(path) as out, pa.ipc.new_file(
                out, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(row)

    @classmethod
    def read(cls, file: str) -> TokenShard:
        system, path = FileSystem.from_uri(file)
        with system.open_input_file(path) as source:
            row = pa.ipc.open_file(source).get_batch(0)
        part = {name: row[name].flatten() for name in row.schema.names}
        size, depth = part["size"].to_pylist()
        planes, ranks = (part[k].to_numpy().reshape(depth, -1) for k in ("plane", "rank"))
        return cls(part["doc_id"], part["stop"].to_numpy(), WaveletMatrix(size, planes, ranks))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Neighbouring documents with about ``SHARD_BYTES`` of text."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(Bytes.of(batch["text"]).lengths)
        start = 0
        while start < len(batch):
            room = SHARD_BYTES - size + (ends[start - 1] if start else 0)
            stop = int(np.searchsorted(ends, room, side="right"))
            if stop > start:
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1] - (ends[start - 1] if start else 0))
            elif not held:
                stop = start + 1
                held.append(batch.slice(start, 1))
            if stop < len(batch):
                yield pa.Table.from_batches(held)
                held, size = [], 0
            start = stop
    if held:
        yield pa.Table.from_batches(held)


def write_tokens(docs: DataFrame, tokenizer: str, end: int = 1, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Write the tokens of all documents, in ascending id order, and list the files.

    Returns ``file, task, before, documents, tokens``: the shards, how many
    tokens the same task has written before, and the sizes.  ``tokenizer`` is
    the path of a tokenizer file; ``end`` closes each document.  A null text
    has the end alone, rows without an id come first, and rows with the same
    id are taken by a hash of their text.

    Files go to the cluster's shared folder under names of their own.  The
    list names only those of tasks that ended well, so a lost executor's files
    are never read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    folder = _shared_address(docs, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, task = Encoder(definition), 0, TaskContext.get().partitionId()
        for shard in _shards(batches):
            ids, stops = encoder.documents(shard["text"].combine_chunks(), end)
            file = f"{folder}/{task:06d}-{uuid4().hex}.arrow"
            TokenShard(shard["doc_id"].combine_chunks(), stops, WaveletMatrix.build(ids)).write(file)
            yield pa.record_batch({"file": [file], "task": [task], "before": [before], "documents": [len(shard)], "tokens": [len(ids)]})
            before += len(ids)

    spark, listed = docs.sparkSession, fresh_subdir(docs.sparkSession, "token-files")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    (rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
     .mapInArrow(write, SHARDS).write.parquet(listed))
    return spark.read.schema(SHARDS).parquet(listed)


def _shared_address(docs: DataFrame, name: str) -> str:
    """A new folder with its full address, so that workers reach the same file system as Spark."""
    context = docs.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(fresh_subdir(docs.sparkSession, name))
    system = path.getFileSystem(context._jsc.hadoopConfiguration())
    system.mkdirs(path)
    return system.makeQualified(path).toString()


def read_tokens(shards: DataFrame) -> DataFrame:
    """``doc_id, start, tokens`` of every document in the files.

    ``start`` counts the tokens of all documents before it; ``tokens`` holds
    the ids as little-endian unsigned 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard.read(row["file"])
                data = shard.tokens.numbers().astype("<u4").view(np.uint8)
                bounds = np.concatenate(([0], shard.stops))
                tokens = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(shard.stops), [None, pa.py_buffer(4 * bounds), pa.py_buffer(data)])
                yield pa.record_batch({"doc_id": shard.doc_ids, "start": row["start"] + bounds[:-1],
                                       "tokens": tokens.cast(pa.binary())})

    earlier = Window.orderBy("of_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = (shards.groupBy(F.col("task").alias("of_task")).agg(F.sum("tokens").alias("all"))
             .select("of_task", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("first")))
    parts = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = shards.join(tasks, F.col("task") == F.col("of_task")).select("file", (F.col("first") + F.col("before")).alias("start"))
    return placed.repartition(max(1, min(parts, shards.count()))).mapInArrow(read, "doc_id long, start long, tokens binary")
