"""Token counts, the unigram baseline and the model's probabilities."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from chainlens.llm.scoring import Contexts, Restaurants, document_score, score_documents, seat, unpacked, word_counts, word_probabilities

SCHEMA = "doc_id long, text string, later boolean, word string"


def test_scores(spark):
    # Made-up sentences of two "languages" that share no words, and odd rows.
    rng = random.Random(1)
    words = [[f"{a}{b}" for b in "aeiou" for a in letters] for letters in ("bcdfg", "klmnp")]
    texts = [" ".join(rng.choice(words[i % 2]) for _ in range(60)) + (" Odd one" if i % 7 == 0 else "") for i in range(200)]
    texts += [None, "", " \n", "x" * 300_000, "NEW words", "https://" + "q7" * 400, "\u6f22\u5b57" * 120]
    rows = [(i, t, i % 5 == 0 or i >= 204, "clash") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, SCHEMA), "later").collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t, _, _ in rows}
    counts = Counter(w for i, _, later, _ in rows if not later for w in tokens[i])
    total, types = counts.total(), len(counts)
    assert len(found) == len(rows)
    for i, r in found.items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[i]), sum(w in counts for w in tokens[i]), total)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in tokens[i])
        assert r.base_score == pytest.approx(base) and -math.inf < r.score < 0
    later = [r for r in found.values() if r.held_out and r.doc_id < 200]
    assert sum(r.score for r in later) > sum(r.base_score for r in later) + len(later)


@pytest.mark.parametrize("bucket_tokens", [1 << 22, 60])
def test_scores_equal_a_plain_version(spark, bucket_tokens):
    # Made-up texts in which no word follows another one twice, so that every customer has a table; one word is in every fourth place.
    rng, rows = random.Random(5), []
    for i in range(60):
        text = [w for k in range(4) for w in (f"new{i}.{k}", "hub", f"w{4 * i + k}", rng.choice("abcdef"))]
        rows.append((i, " ".join([*text, f"last{i}"]), False, "clash"))
    rows += [(100, "hub w1 hub w1 hub unseen hub", True, None), (101, None, True, None)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    known = word_probabilities(word_counts(docs.selectExpr("doc_id", "text", "later held_out")).coalesce(1)).collect()
    p = {r.word: math.exp(r.log_p) for r in known}
    follows, seen = Counter(), Counter()
    for _, text, later, _ in rows:
        tokens = ["", *(text or "").split(), ""]
        if not later:
            follows.update(zip(tokens, tokens[1:]))
    for before, _ in follows.elements():
        seen[before] += 1
    assert max(follows.values()) == 1
    for r in score_documents(docs, "later", bucket_tokens=bucket_tokens).collect():
        tokens, own, expected = ["", *(dict((i, t) for i, t, _, _ in rows)[r.doc_id] or "").split(), ""], Counter(), 0.0
        for before, word in zip(tokens, tokens[1:]):
            chance = (0.2 * follows[before, word] + (1 + 0.8 * seen[before]) * p[word]) / (1 + seen[before])
            chance = (max(own[word] - 0.8, 0) + (200 + 0.8 * len(own)) * chance) / (200 + own.total())
            expected += math.log10(chance)
            own[word] += 1
        assert r.score == pytest.approx(expected, rel=0.01)


def test_probabilities_add_up():
    rng = np.random.default_rng(0)
    grams, counts = np.unique(rng.integers(0, 10 ** 3, 400), return_counts=True)
    model = Restaurants(grams, counts, 3, 10, rng)
    every = model.probability(np.arange(10 ** 3)).reshape(100, 10)
    assert every.sum(axis=1) == pytest.approx(np.ones(100)) and every.min() > 0
    share = sum(10 ** document_score(np.array([0, 1, 0, w]), np.log(np.full(4, 0.25))) for w in range(4))
    assert share == pytest.approx(10 ** document_score(np.array([0, 1, 0]), np.log(np.full(3, 0.25))))


def test_seating_is_between_one_table_and_one_each():
    customers = np.array([0, 1, 2, 50, 100_000])
    tables = seat(customers, np.full(5, 0.5), 0.5, np.random.default_rng(0))
    assert tables[0] == 0 and tables[1] == 1 and (tables <= customers).all() and tables[4] > tables[3]


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], SCHEMA), "later").count() == 0


def test_pairs_travel_small_and_whole():
    # Made-up words, the first ones far more frequent, in a chunk of 200,000 tokens.
    rng = np.random.default_rng(3)
    ids = (rng.pareto(0.7, 200_000) * 20).astype(np.int64) % 30_000
    words, ids, c = np.unique(ids, return_inverse=True, return_counts=True)
    keys, p, answers = rng.permutation(len(words)), 0.5 ** rng.integers(1, 20, len(words)), []
    for frequent in (c > 0, c > 50, c < 0):
        contexts = Contexts(len(ids), pd.DataFrame({"key": keys, "c": c, "p": p})[frequent], 1 << 17)
        request = pd.DataFrame({"chunk": 0, **contexts.request(ids, np.ones(len(ids)), keys, p)})
        answers.append(pd.concat([contexts.seated(asked) for _, asked in request.groupby("bucket")]))
        before, _, _, at = contexts.pairs(ids, keys)
        customers = unpacked(answers[-1]["customers"], np.int64)
        assert (customers == np.bincount(at)).all() and len(request) == 2
        sent = sum(map(len, request[["before", "after", "n", "p"]].to_numpy().ravel()))
        back = sum(map(len, answers[-1][["customers", "tables", "opened"]].to_numpy().ravel()))
        assert sent < 9 * len(before) and back < 3 * len(before)
    for other in answers[1:]:
        pd.testing.assert_frame_equal(answers[0], other)
