"""Find benchmark items inside documents, word for word or slightly changed."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from chainlens.llm.shingles import BLOCK, bits_of, majority, packed, shingle_hashes, words_of
from chainlens.llm.stored import stored

SHINGLE = 5
LEAST_SIMILARITY = 0.8
#: Texts at similarity 0.8 differ in about 10 of 64 bits; 23 is more than four deviations above.
RADIUS = 23
BLOCKS = 8
WORDS_PER_INDEX = 200_000
MATCHES = "array<struct<item_id: long, start: int, words: int, similarity: double>>"
LEAKS = "doc_id long, item_id long, start int, words int, similarity double"


class ItemIndex:
    """Fingerprints of a bounded set of items, looked up by blocks of eight bits.

    Two fingerprints within ``RADIUS`` bits differ in at most
    ``RADIUS // BLOCKS`` bits of some block, so the union over blocks misses
    none of them.
    """

    def __init__(self, items: list[tuple[int, list[bytes]]]):
        self.sizes: dict[int, tuple] = {}
        by_size: dict[int, list] = {}
        self.short: dict[int, dict] = {}
        for item_id, words in items:
            hashes = shingle_hashes(words, SHINGLE)
            if len(words) < SHINGLE:
                self.short.setdefault(len(words), {}).setdefault(int(hashes[0]), []).append(item_id)
            else:
                by_size.setdefault(len(hashes), []).append((item_id, hashes))
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *[h for own in by_size.values() for _, h in own]]))
        self.probe = np.zeros(1 << 20, bool)
        self.probe[self.known >> np.uint64(44)] = True
        values = np.arange(256, dtype=np.uint8)
        for size, own in by_size.items():
            prints = np.array([majority(h) for _, h in own], np.uint64)
            blocks = prints.astype("<u8").view(np.uint8).reshape(-1, BLOCKS)
            near = np.bitwise_count(values[None, :, None] ^ blocks.T[:, None, :]) <= RADIUS // BLOCKS
            self.sizes[size] = ([i for i, _ in own], [Counter(h.tolist()) for _, h in own], prints, near)

    def matches(self, text: bytes | None) -> list[dict]:
        """The most similar window of each item that the text holds, the first among equals."""
        words = words_of(text)
        return self._short_matches(words) + self._long_matches(words)

    def _short_matches(self, words: list[bytes]) -> list[dict]:
        """The first place of each item under five words, word for word."""
        found = []
        for size, items in self.short.items():
            hashes = shingle_hashes(words, size) if len(words) >= size else np.zeros(0, np.uint64)
            places = np.flatnonzero(np.isin(hashes, np.fromiter(items, np.uint64, len(items))))
            firsts = {int(hashes[at]): at for at in places[::-1].tolist()}
            found += [{"item_id": i, "start": at, "words": size, "similarity": 1.0} for h, at in firsts.items() for i in items[h]]
        return found

    def _long_matches(self, words: list[bytes]) -> list[dict]:
        if len(words) < SHINGLE or not len(self.known):
            return []
        hashes = shingle_hashes(words, SHINGLE)
        hit = self.probe[hashes >> np.uint64(44)]
        maybe = hashes[hit]
        hit[hit] = self.known[np.searchsorted(self.known, maybe) % len(self.known)] == maybe
        if not hit.any():
            return []
        best: dict[tuple, tuple] = {}
        for own_size, (ids, counters, prints, near) in self.sizes.items():
            size = min(own_size, len(hashes))
            for at in range(0, len(hashes) - size + 1, BLOCK):
                part = slice(at, min(at + BLOCK + size - 1, len(hashes)))
                for start, k in self._candidates(hashes[part], hit[part], size, prints, near):
                    found = similarity(Counter(hashes[at + start:at + start + size].tolist()), counters[k])
                    if found >= LEAST_SIMILARITY and found > best.get((own_size, k), (0,))[0]:
                        best[own_size, k] = (found, ids[k], at + start, size + SHINGLE - 1)
        return [{"item_id": i, "start": s, "words": n, "similarity": f} for f, i, s, n in best.values()]

    @staticmethod
    def _candidates(hashes, hit, size, prints, near) -> Iterator[tuple[int, int]]:
        """Windows and items with fingerprints within ``RADIUS`` bits.

        Windows without any shingle of an item have similarity zero and are skipped.
        """
        hits = np.concatenate(([0], np.cumsum(hit)))
        starts = np.flatnonzero(hits[size:] > hits[:-size])
        if not len(starts):
            return
        low, high = starts[0], starts[-1] + size
        sums = np.zeros((high - low + 1, 64), np.int32)
        np.cumsum(bits_of(hashes[low:high]), axis=0, out=sums[1:])
        windows = packed(2 * (sums[starts - low + size] - sums[starts - low]) > size)
        blocks = windows.astype("<u8").view(np.uint8).reshape(-1, BLOCKS)
        maybe = np.zeros((len(starts), len(prints)), bool)
        for j in range(BLOCKS):
            maybe |= near[j][blocks[:, j]]
        at, k = np.nonzero(maybe)
        close = np.bitwise_count(windows[at] ^ prints[k]) <= RADIUS
        yield from zip(starts[at[close]].tolist(), k[close].tolist())


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity; a shingle weighs as often as it occurs."""
    shared = sum(min(n, b[h]) for h, n in a.items() if h in b)
    return shared / (a.total() + b.total() - shared)


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[ItemIndex]:
    """Indexes over the items, each of at most ``WORDS_PER_INDEX`` words or one item."""
    block, size = [], 0
    rows = items.select(F.col(item_id).cast("long"), F.col(text).cast("binary")).toLocalIterator()
    for key, content in rows:
        words = words_of(bytes(content) if content is not None else None)
        if not words:
            continue
        if block and size + len(words) > WORDS_PER_INDEX:
            yield ItemIndex(block)
            block, size = [], 0
        block.append((key, words))
        size += len(words)
    if block:
        yield ItemIndex(block)


def _search(docs: DataFrame, index: ItemIndex) -> DataFrame:
    @F.pandas_udf(MATCHES)
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([index.matches(t) for t in texts], dtype=object)

    # Keeps the optimizer from copying the search into filters on its result.
    return docs.select("doc_id", F.explode(of.asNondeterministic()(F.col("text").cast("binary"))).alias("leak")).select("doc_id", "leak.*")


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id, item_id, start, words, similarity``: the best window of each item found in each text.

    Every window with as many words as an item gets a SimHash of its five-word
    shingles; those near an item's fingerprint are compared exactly, and
    similarity 0.8 counts as a leak.  A text shorter than an item is one
    window.  Items under five words are found word for word; texts and items
    without words never match.  Repeated rows give repeated matches.  Items
    are read in blocks of bounded size, and each block in turn is sent to the
    documents, which don't move.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = (_search(docs, index) for index in item_blocks(items, item_id, item_text))
    return stored(docs.sparkSession, "leaks", found, LEAKS)
