"""Exact search against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.llm import topk
from chainlens.llm.topk import scaled_floor, top_k


@pytest.mark.parametrize("block", [topk.QUERY_BLOCK, 5])
def test_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "QUERY_BLOCK", block)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(3000)]
    rows += [(5000 + i, [0.5] * 8) for i in range(1500)]
    rows += [(7000, None), (7001, []), (7002, [1.0, None] * 4), (7100, [float("nan")] * 8), (7200, [float("inf")] * 8),
             (8000, [1.0, 2.0]), (8001, [3.0, 4.0])]
    vectors = spark.createDataFrame(rows, "id long, raw array<double>").select("id", scaled_floor(F.col("raw"), 1024).alias("vector"))
    found = {}
    for r in top_k(vectors, F.col("id") % 100 == 0, 10).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    usable = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in rows if v and None not in v and np.isfinite(v).all()}
    expected = {}
    for q in (i for i in usable if i % 100 == 0):
        scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        expected[q] = [(k + 1, i, -s) for k, (s, i) in enumerate(scores[:10])]
    assert {q: sorted(own) for q, own in found.items()} == expected


def test_empty_table(spark):
    assert top_k(spark.createDataFrame([], "id long, vector array<long>"), F.lit(True), 3).count() == 0
