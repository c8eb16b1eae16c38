"""Repeated lines against a pairwise comparison."""

import random

import numpy as np

from chainlens.llm import lines as L
from chainlens.llm.lines import repeated_lines, similarity, without_lines

SCHEMA = "doc_id long, text string, line string"


def test_near_copies_of_lines_go(spark):
    # Made-up lines of random words; some documents repeat them with one word changed.
    rng = random.Random(3)
    lines = [" ".join(rng.choice("abcdefghijkl") * rng.randint(2, 6) for _ in range(60)) for _ in range(30)]
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, "so long " * 20_000)]
    for i in range(120):
        words = lines[i % 30].split()
        words[rng.randrange(60)] = "changed"
        rows.append((10 + i, "\n".join([f"only here {i * 7919}", " ".join(words) if i % 3 else lines[i % 30], "", " the same line "])))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    every = [(i, n, x.strip(" ")) for i, t in rows for n, x in enumerate((t or "").split("\n")) if x.strip(" ")]
    expected = set()
    for k, (i, n, x) in enumerate(every):
        if any(x == y or similarity(x.encode(), y.encode()) >= 0.8 for _, _, y in every[:k]):
            expected.add((i, n))
    found = repeated_lines(docs).checkpoint()
    assert {(r.doc_id, r.line_no) for r in found.collect()} == expected
    cleaned = {r.doc_id: r.text for r in without_lines(docs, found).collect()}
    texts = dict(rows)
    assert cleaned == {i: t if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in expected)
                       for i, t in texts.items()}


def test_empty_table(spark):
    assert repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_link_is_lost_in_a_crowded_bucket(spark, monkeypatch):
    def one_bucket(lines):
        return np.zeros((len(lines), 12), np.uint64)

    # Made-up lines from one template; all of them share every band.
    monkeypatch.setattr(L, "signatures", one_bucket)
    rng = random.Random(8)
    template = ["%08x" % rng.getrandbits(32) for _ in range(20)]
    texts = []
    for _ in range(150):
        words = template.copy()
        for place in rng.sample(range(20), rng.randint(1, 5)):
            words[place] = f"other{rng.randrange(4)}xx"
        texts.append(" ".join(words))
    texts += ["short", "short", "x", texts[0] + " and a tail that makes it longer " * 3]
    family = list(range(len(texts)))
    for i, x in enumerate(texts):
        for j, y in enumerate(texts[:i]):
            if family[i] != family[j] and similarity(x.encode(), y.encode()) >= 0.8:
                low, high = sorted((family[i], family[j]))
                family = [low if f == high else f for f in family]
    expected = {(i, f) for i, f in enumerate(family) if i != f}
    assert 10 < len({f for f in family}) < 140
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {(r.doc_id, r.kept_doc_id) for r in repeated_lines(docs).collect()} == expected


def test_lines_around_one_passage_are_not_paired(spark, monkeypatch):
    compared, verified = [], L.verified

    def counted(pairs, texts):
        compared.append(pairs.count())
        return verified(pairs, texts)

    # Made-up lines of random digits; all hold the same passage, and one line is a near copy of another.
    monkeypatch.setattr(L, "verified", counted)
    rng = random.Random(4)
    passage = "%0300x" % rng.getrandbits(1200)
    texts = [f"{passage} {rng.getrandbits(560):0140x}" for _ in range(300)]
    texts.append(texts[7] + " again")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r.doc_id, r.kept_doc_id) for r in repeated_lines(docs).collect()] == [(300, 7)]
    assert compared[-1] < len(texts)
