"""Ranked search against scores computed text by text."""

import math
import random
import re
from collections import Counter

from chainlens.llm import ranking
from chainlens.llm.ranking import rank

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k=10):
    counts = [(i, Counter(terms(t))) for i, t, _ in docs if i is not None]
    held, every = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    spread, out = Counter(t for _, c in counts for t in c), []
    for item, text in items.items():
        scored = []
        for i, c in counts:
            damp = 25 + 75 * c.total() * held // every
            score = sum(math.floor(1000 * math.log((2 * held + 2) / (2 * spread[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * damp))
                        for t in terms(text) if t in c)
            scored += [(-score, i)] if score else []
        out += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def test_equals_brute_force_whatever_the_block_sizes(spark, monkeypatch):
    # Made-up texts; "all" is everywhere, and some documents are equal.
    rng = random.Random(8)
    words = [f"W{i}" for i in range(60)] + ["été", "漢字", "ÀB", "x1"]
    docs = [(i, " all, " + "-".join(rng.choices(words, k=rng.randint(0, 40))), "x") for i in range(700)]
    docs += [(1000 + i, "w1 w2;w2", "x") for i in range(30)] + [(2000, None, "x"), (2001, "", "x"), (2002, "été " * 9000, "x"), (None, "w3", "x")]
    items = {i: " ".join(rng.choices(words, k=12)) + " all" for i in range(25)} | {50: "w1 W1 w2", 51: "unseen", 52: "", 53: None}
    tables = (spark.createDataFrame(docs, "doc_id long, text string, score string"),
              spark.createDataFrame([*items.items(), (1, items[1]), (None, "w1")], "item_id long, text string"))
    assert sorted(map(tuple, rank(*tables).collect())) == brute_force(docs, items)
    monkeypatch.setattr(ranking, "BUNDLE_ITEMS", 11)
    monkeypatch.setattr(ranking, "SHARD_DOCUMENTS", 50)
    assert sorted(map(tuple, rank(*tables).collect())) == brute_force(docs, items)


def test_empty_tables(spark):
    none, some = (spark.createDataFrame(r, "doc_id long, item_id long, text string") for r in ([], [(1, 1, "a b")]))
    assert rank(none, some).count() == rank(some, none).count() == rank(none, none).count() == 0
    assert sorted(map(tuple, rank(some, some).collect())) == brute_force([(1, "a b", "x")], {1: "a b"})
