"""Mined negatives against all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.llm import negatives
from chainlens.llm.negatives import SubsetSums, mine

SCHEMA = "id long, label int, vector array<long>, score string"


def brute_force(rows, anchors):
    usable = [(i, lab, np.array(v)) for i, lab, v, _ in rows if i is not None and lab is not None and v]
    out = []
    for a, label, vector in (r for r in usable if anchors(r[0])):
        scored = sorted((-int(v @ vector), i, lab) for i, lab, v in usable if i != a and len(v) == len(vector))
        for s, p, _ in [r for r in scored if r[2] == label][:5]:
            fits = [(i, n) for n, i, lab in scored if lab != label and 30 * -s <= 100 * -n <= 90 * -s]
            out += [(a, p, k + 1, i, -s, -n) for k, (i, n) in enumerate(fits[:10])]
    return sorted(out)


@pytest.mark.parametrize("table_bytes", [negatives.TABLE_BYTES, 1 << 16])
def test_equals_brute_force_whatever_the_block_size(spark, monkeypatch, table_bytes):
    monkeypatch.setattr(negatives, "TABLE_BYTES", table_bytes)
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(4)), rng.integers(-40, 90, 11).tolist(), "x") for i in range(1500)]
    rows += [(2000 + i, i % 2, [50] * 11, "x") for i in range(300)]
    rows += [(3000, None, [1] * 11, "x"), (3100, 1, None, "x"), (3200, 1, [], "x"), (None, 1, [1] * 11, "x"), (3300, 1, [1, 2], "x"),
             (3301, 1, [3, 4], "x"), (3302, 2, [2, 2], "x"), (3400, 9, [5] * 11, "x")]
    found = mine(spark.createDataFrame(rows, SCHEMA), F.col("id") % 100 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 100 == 0)


def test_lookups_give_exact_products():
    rng = np.random.default_rng(6)
    a, b = rng.integers(-70_000, 70_000, (9, 13)), rng.integers(-70_000, 70_000, (30, 13))
    assert (SubsetSums(a).scores(b) == b @ a.T).all() and (SubsetSums(a).scores(b * 0) == 0).all()


def test_empty_table(spark):
    assert mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
