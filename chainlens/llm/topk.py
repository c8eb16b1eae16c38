"""Exact inner-product search with ball trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from chainlens.llm.stored import stored

LEAF = 256
TREE_ROWS = 1 << 16
QUERY_BLOCK = 4096
NOTHING = -np.iinfo(np.int64).max
FOUND = "query_id long, vec_id long, score long"


def scaled_floor(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null for a vector with a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class Search:
    """The best ``k`` scores so far of a block of queries, and the search that improves them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.linalg.norm(vectors.astype(float), axis=1)
        self.least = np.full(len(ids), NOTHING)
        self.reset()

    def reset(self) -> None:
        shape = (len(self.ids), self.k)
        self.scores, self.found = np.full(shape, NOTHING), np.full(shape, NOTHING)

    def share(self) -> None:
        """Keep the current k-th scores as bounds for searches of other rows."""
        self.least = np.maximum(self.least, self.scores[:, -1])
        self.reset()

    def compare(self, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray) -> None:
        """Score the rows for the given queries and keep the best, smaller ids first among equals."""
        scores = inner_products(self.vectors[queries], vectors)
        own = self.ids[queries][:, None] == ids[None, :]
        scores[own] = NOTHING
        useful = np.flatnonzero((scores >= np.maximum(self.bound(queries), NOTHING + 1)[:, None]).any(axis=1))
        q = queries[useful]
        scores = np.hstack([self.scores[q], scores[useful]])
        found = np.hstack([self.found[q], np.broadcast_to(ids, (len(q), len(ids)))])
        order = np.lexsort((found, -scores), axis=1)[:, :self.k]
        self.scores[q] = np.take_along_axis(scores, order, axis=1)
        self.found[q] = np.take_along_axis(found, order, axis=1)

    def bound(self, queries: np.ndarray) -> np.ndarray:
        """A score that k rows are known to reach; lower ones can't be in the result."""
        return np.maximum(self.least[queries], self.scores[queries, -1])

    def visit(self, node: tuple, queries: np.ndarray) -> None:
        """Branch and bound: drop queries that the ball can't serve, then take the better child first."""
        queries = queries[self.upper(node, queries) >= self.bound(queries)]
        if not len(queries):
            return
        _, _, ids, vectors, left, right = node
        if left is None:
            self.compare(ids, vectors, queries)
            return
        first = self.upper(left, queries) >= self.upper(right, queries)
        self.visit(left, queries[first])
        self.visit(right, queries)
        self.visit(left, queries[~first])

    def upper(self, node: tuple, queries: np.ndarray) -> np.ndarray:
        """The largest inner product with any point of the ball, with room for rounding."""
        centre, radius = node[:2]
        most = self.vectors[queries].astype(float) @ centre + self.norms[queries] * radius
        return most + 1e-9 * self.norms[queries] * (np.linalg.norm(centre) + radius) + 1


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of whole-number vectors; floats serve while they hold every sum."""
    if a.size and b.size and np.abs(a.astype(float)).max() * np.abs(b.astype(float)).max() * a.shape[1] < 2.0 ** 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def ball_tree(ids: np.ndarray, vectors: np.ndarray) -> tuple:
    """Nodes of (centre, radius, ids, vectors, left, right), split across the widest direction."""
    points = vectors.astype(float)
    centre = points.mean(axis=0)
    away = np.linalg.norm(points - centre, axis=1)
    if len(ids) <= LEAF:
        return centre, away.max(), ids, vectors, None, None
    far = points[away.argmax()]
    other = points[np.linalg.norm(points - far, axis=1).argmax()]
    order = np.argsort(points @ (other - far), kind="stable")
    left, right = np.array_split(order, 2)
    return centre, away.max(), None, None, ball_tree(ids[left], vectors[left]), ball_tree(ids[right], vectors[right])


def _numbers(frame: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the frame's rows, by vector length."""
    for _, own in frame.groupby(frame["vector"].map(len)):
        yield own["id"].to_numpy(np.int64), np.array(own["vector"].tolist(), np.int64).reshape(len(own), -1)


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query.

    ``vectors`` has ``id`` (long) and ``vector`` (array of longs); rows with
    ``is_query`` are searched for among all rows but their own.  Ties go to
    the smaller id, vectors are compared with those of equal length only, and
    null or empty ones take no part.

    Queries are taken in blocks of bounded size, one after another.  The k-th best score among a
    block's own rows is shared with all tasks as the first bound.  Each task
    builds a ball tree over the rows it holds, up to ``TREE_ROWS`` at a time,
    and carries the scores from tree to tree.
    """
    vectors = vectors.where(F.size("vector") > 0)
    queries, vectors = vectors.where(is_query).select("id", "vector"), vectors.select("id", "vector")
    rows = queries.count()
    blocks = -(-rows // QUERY_BLOCK)
    found = (_search(vectors, queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toPandas(), k)
             for b in range(blocks))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (stored(vectors.sparkSession, "nearest", found, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(vectors: DataFrame, block: pd.DataFrame, k: int) -> DataFrame:
    searches = {}
    for ids, numbers in _numbers(block):
        searches[numbers.shape[1]] = search = Search(ids, numbers, k)
        everything = np.arange(len(ids))
        for at in range(0, len(ids), LEAF):
            search.compare(ids[at:at + LEAF], numbers[at:at + LEAF], everything)
        search.share()

    def trees(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Frames joined to about ``TREE_ROWS`` rows."""
        held, rows = [], 0
        for frame in frames:
            held.append(frame)
            rows += len(frame)
            if rows >= TREE_ROWS:
                yield pd.concat(held)
                held, rows = [], 0
        if rows:
            yield pd.concat(held)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in trees(frames):
            for ids, numbers in _numbers(frame):
                if search := searches.get(numbers.shape[1]):
                    search.visit(ball_tree(ids, numbers), np.arange(len(search.ids)))
        for search in searches.values():
            q, place = np.nonzero(search.scores > NOTHING)
            yield pd.DataFrame({"query_id": search.ids[q], "vec_id": search.found[q, place], "score": search.scores[q, place]})
            search.reset()

    return vectors.mapInPandas(run, FOUND)
