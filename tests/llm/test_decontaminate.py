"""Benchmark items inside documents, exact and with changed words."""

import random
from collections import Counter

from chainlens.llm import decontaminate
from chainlens.llm.decontaminate import find_leaks

SCHEMA = "doc_id long, text string, leaks string"


def test_finds_exact_and_changed_items_and_leaves_others(spark):
    # Made-up items and documents of random words.
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = {i: words(n) for i, n in enumerate([16, 30, 45, 59, 59])}
    rows, expected = [(1, None, None), (2, "", None), (3, " ".join(items[0][:6]), None)], {}
    for i, item in items.items():
        changed = list(item)
        changed[-1] = "other"
        for k, passage in enumerate((item, [w.upper() for w in item], changed if len(item) > 30 else item)):
            before = words(rng.randrange(400))
            rows.append((10 * i + k + 10, "\n ".join(before + passage + words(90)), "clash"))
            # Without its last word, the window one word earlier is as similar, and the first one counts.
            expected[rows[-1][0]] = (i, len(before) - (passage is changed and len(item) > 30), len(item))
    rows += [(1000 + i, " ".join(words(300)), None) for i in range(30)]
    rows.append((2000, " ".join(words(70_000) + items[1]), None))
    expected[2000] = (1, 70_000, 30)
    benchmark = [(i, " ".join(w)) for i, w in items.items()] + [(7, None), (8, "too short an item")]
    found = find_leaks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(benchmark, "item_id long, text string"))
    assert sorted((r.doc_id, (r.item_id, r.start, r.words)) for r in found.collect()) == sorted(expected.items())


def similarity(a, b):
    a, b = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (a, b))
    return (a & b).total() / max(1, (a | b).total())


def test_equals_brute_force_with_nested_short_and_cut_items(spark, monkeypatch):
    # Made-up items; some lie inside others, some are shorter than a shingle, and some texts are shorter than the items.
    rng = random.Random(4)
    long = [f"w{i}" for i in range(40)]
    items = {0: long, 1: long[:36], 2: long[4:], 3: long[:7], 4: ["w1", "w2"], 5: ["w39"], 6: long[:36]}
    texts = {i: [f"x{rng.randrange(50)}" for _ in range(rng.randrange(20))] + long[a:b] for i, (a, b) in enumerate(
        (a, b) for a in (0, 1, 4) for b in (2, 5, 7, 33, 36, 38, 40))}
    expected = set()
    for i, words in texts.items():
        for k, item in items.items():
            size = min(len(item), len(words)) if len(item) >= 5 else len(item)
            windows = [words[s:s + size] for s in range(len(words) - size + 1)]
            if item in windows if len(item) < 5 else len(words) >= 5 and max(similarity(w, item) for w in windows) >= 0.8:
                expected.add((i, k))
    tables = (spark.createDataFrame([(i, " ".join(w), None) for i, w in texts.items()], SCHEMA),
              spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in find_leaks(*tables).collect()} == expected
    monkeypatch.setattr(decontaminate, "WORDS_PER_INDEX", 50)
    assert {(r.doc_id, r.item_id) for r in find_leaks(*tables).collect()} == expected


def test_no_items(spark):
    docs = spark.createDataFrame([(1, "text", None)], SCHEMA)
    assert find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
