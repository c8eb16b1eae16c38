"""Shard sizes, slots and the treatment of equal texts."""

from collections import defaultdict

from pyspark.sql import functions as F

from chainlens.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, shard string"


def placed(spark, rows, **options):
    return shard_documents(spark.createDataFrame(rows, SCHEMA), **options).collect()


def test_even_sizes_and_gapless_slots(spark):
    # A third of the rows repeats one text.
    rows = [(i, "same text" if i % 3 == 0 else f"text {i} " * (i % 17), "old") for i in range(6000)]
    found = placed(spark, rows, shards=16)
    texts = {i: t for i, t, _ in rows}
    assert {r.doc_id: r.size for r in found} == {i: len(t.encode()) + 1 for i, t in texts.items()}
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(sizes) == list(range(16))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in found)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_small_groups_of_equal_texts_stay_together(spark):
    rows = [(i, f"text {i // 3}", None) for i in range(9000)]
    shards = defaultdict(set)
    for r in placed(spark, rows, shards=4, tolerance=0.01):
        shards[r.text].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_shards_follow_an_order(spark):
    rows = [(i, "text " * (i % 9), "old") for i in range(3000)]
    found = placed(spark, rows, shards=4, order=F.col("doc_id") * 1000)
    assert [r.doc_id for r in sorted(found, key=lambda r: (r.shard, r.slot))] == list(range(3000))
    sizes = [sum(r["size"] for r in found if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * 41


def test_odd_rows(spark):
    found = placed(spark, [(1, None, None), (2, "", None), (3, "é" * 50_000, None), (3, "é" * 50_000, None)], shards=3)
    assert sorted(r["size"] for r in found) == [1, 1, 100_001, 100_001]
    assert all(0 <= r.shard < 3 for r in found)
    assert placed(spark, []) == []
