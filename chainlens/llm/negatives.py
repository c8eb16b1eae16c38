"""Hard negatives for contrastive training, from full scores by table lookup.

A vector of whole numbers is a stack of bit planes, and each plane is a row of
bytes with a bit for each of eight neighbouring components.  For every anchor
and group of eight components a table holds the sums of all 256 subsets.  So a
plane's share of an inner product is one lookup for each group, and doubling
and adding the planes' shares gives the exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from chainlens.llm.stored import stored

GROUP = 8
#: Bytes of tables for a block of anchors.
TABLE_BYTES = 1 << 25
CHUNK = 512
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
MINED = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


class SubsetSums:
    """The sums of all subsets of each eight neighbouring components of some vectors."""

    def __init__(self, vectors: np.ndarray):
        groups = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % GROUP))).reshape(len(vectors), -1, GROUP)
        subsets = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
        self.tables = np.ascontiguousarray(np.einsum("sc,vgc->gsv", subsets, groups))

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Exact inner products, a row for each of ``vectors``."""
        depth = 1 + max(int(vectors.max(initial=0)).bit_length(), int(~vectors.min(initial=0)).bit_length())
        total = 0
        for plane in reversed(range(depth)):
            packed = np.packbits((vectors >> plane & 1).astype(np.uint8), axis=1)
            share = sum(table[packed[:, g]] for g, table in enumerate(self.tables))
            # The highest plane of a two's complement number counts negative.
            total = 2 * total + share if plane < depth - 1 else -share
        return total


class Best:
    """The first ``k`` candidates of each slot: higher scores first, then smaller ids."""

    def __init__(self, slots: int, k: int):
        self.k, self.least = k, np.full(slots, LEAST)
        self.slot = self.score = self.id = np.zeros(0, np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        slot, score, ids = (np.concatenate(x) for x in ((self.slot, slot), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, slot))
        place = np.arange(len(order)) - np.searchsorted(slot[order], slot[order])
        order = order[place < self.k]
        self.slot, self.score, self.id = slot[order], score[order], ids[order]
        last = place[place < self.k] == self.k - 1
        self.least[self.slot[last]] = self.score[last]


def _best(candidates: DataFrame, wanted: pd.DataFrame, k: int) -> DataFrame:
    """``anchor_id, positive_id, score, id``: the first ``k`` candidates of each task for each wanted row.

    ``wanted`` has ``anchor_id, label, vector, positive_id, low, high, same``.
    Candidates have the anchor's label or another one, as ``same`` says, and
    scores from ``low`` to ``high``.
    """
    blocks = []
    for _, own in wanted.groupby(wanted["vector"].map(len)):
        own = own.sort_values("anchor_id", kind="stable")
        anchors = own.drop_duplicates("anchor_id")
        of = np.searchsorted(anchors["anchor_id"].to_numpy(), own["anchor_id"].to_numpy())
        blocks.append((own.drop(columns="vector"), np.array(anchors["vector"].tolist(), np.int64), of))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_blocks = [(SubsetSums(vectors), of, own, Best(len(own), k)) for own, vectors, of in blocks]
        by_length = {vectors.shape[1]: b for (_, vectors, _), b in zip(blocks, open_blocks)}
        for frame in frames:
            for length, rows in frame.groupby(frame["vector"].map(len)):
                if length in by_length:
                    for at in range(0, len(rows), CHUNK):
                        compare(rows.iloc[at:at + CHUNK], *by_length[length])
        for _, _, own, best in open_blocks:
            yield pd.DataFrame({"anchor_id": own["anchor_id"].to_numpy()[best.slot], "score": best.score, "id": best.id,
                                "positive_id": own["positive_id"].to_numpy()[best.slot]})

    def compare(rows: pd.DataFrame, sums: SubsetSums, of: np.ndarray, own: pd.DataFrame, best: Best) -> None:
        scores = sums.scores(np.array(rows["vector"].tolist(), np.int64))
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        anchor, label, low, high, same = (own[c].to_numpy() for c in ("anchor_id", "label", "low", "high", "same"))
        for part in np.array_split(np.arange(len(of)), -(-len(of) // 2048)):
            found = scores[:, of[part]]
            fits = (found >= np.maximum(low, best.least)[part]) & (found <= high[part])
            fits &= (labels[:, None] == label[part]) == same[part]
            row, slot = np.nonzero(fits)
            other = ids[row] != anchor[part][slot]
            row, slot = row[other], slot[other]
            best.add(part[slot], found[row, slot], ids[row])

    return candidates.mapInPandas(run, "anchor_id long, score long, id long, positive_id long")


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         nearest: int = 90, farthest: int = 30) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``id`` (long), ``label`` and ``vector`` (array of longs);
    rows with a null in any of them take no part, and vectors are compared
    with those of equal length only.  Scores are inner products; higher ones
    come first, and smaller ids among equals.  An anchor's positives are the
    first rows of its own label.  Each positive gets the first rows of other
    labels that score from ``farthest`` to ``nearest`` percent of it.  An id
    that occurs again is one anchor (its smallest vector) but several
    candidates.

    Anchors go to all rows in blocks of bounded size, one block after another.
    """
    spark = vectors.sparkSession
    usable = vectors.where("id is not null and label is not null and size(vector) > 0").select("id", "label", "vector")
    anchors = usable.where(is_anchor).groupBy("id").agg(F.min(F.struct("vector", "label")).alias("own")).select(
        F.col("id").alias("anchor_id"), "own.label", "own.vector")
    rows, longest = anchors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    blocks = -(-rows // max(1, TABLE_BYTES // (8 * 256 * -(-longest // GROUP))))

    def first(found: DataFrame, k: int) -> DataFrame:
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def results() -> Iterator[DataFrame]:
        for b in range(blocks):
            block = anchors.where(F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)) == b).toPandas()
            wanted = block.assign(positive_id=-1, low=LEAST, high=MOST, same=True)
            own = first(_best(usable, wanted, positives), positives).select(
                "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).toPandas()
            score = own["positive_score"]
            wanted = block.merge(own.assign(low=-(-farthest * score // 100), high=nearest * score // 100, same=False))
            if len(wanted):
                scores = spark.createDataFrame(own, "own_anchor long, own_positive long, positive_score long")
                found = first(_best(usable, wanted, negatives), negatives)
                yield (found.join(F.broadcast(scores), (F.col("anchor_id") == F.col("own_anchor")) & (F.col("positive_id") == F.col("own_positive")))
                       .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                               F.col("score").alias("negative_score")))

    return stored(spark, "negatives", results(), MINED)
