"""Shares, repeats and positions of mixed sources."""

from collections import defaultdict

import pytest

from chainlens.llm.mixing import assign_positions, share_out, training_order

SCHEMA = "doc_id long, text string, source string, size string"


def test_shares_respect_caps_and_add_up():
    assert share_out([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    shares = share_out([10, 1000, 1000], [5, 2, 1])
    assert shares == pytest.approx([30, 1980 * 2 / 3, 1980 / 3])
    assert share_out([0, 50], [5, 2]) == [0, 50]
    assert share_out([], []) == [] and share_out([0, 0], [1, 1]) == [0, 0]


def test_taken_words_meet_targets(spark):
    # Half of the rows come from one source; one row has neither text nor source.
    rows = [(i, "w " * (i % 23), "big" if i % 2 else f"s{i % 5}", "old") for i in range(4000)] + [(9999, None, None, "old")]
    mixed = assign_positions(spark.createDataFrame(rows, SCHEMA))
    found = mixed.collect()
    assert len(found) == len(rows)
    taken, targets, sizes = defaultdict(int), {}, defaultdict(int)
    for r in found:
        taken[r.source] += r.copies * r["size"]
        sizes[r.source] += r["size"]
        targets[r.source] = r.target
        assert 0 <= r.copies <= 3 and len(r.positions) == r.copies
        assert all(0 <= p <= 1 for p in r.positions)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 23 for s in targets)
    ordered = training_order(mixed).collect()
    assert len(ordered) == sum(r.copies for r in found)
    assert [r.position for r in ordered] == sorted(r.position for r in ordered)
    assert sorted(mixed.collect()) == sorted(found)


def test_positions_follow_the_schedule(spark):
    rows = [(i, "one two", s, None) for i in range(1000) for s in ("a", "b")]
    docs = assign_positions(spark.createDataFrame(rows, SCHEMA), lambda sources: [(3.0, 1.0), (1.0, 1.0)])
    positions = defaultdict(list)
    for r in docs.collect():
        positions[r.source] += r.positions
    early = {s: sum(p < 0.5 for p in own) / len(own) for s, own in positions.items()}
    assert early == pytest.approx({"a": 2.5 / 4, "b": 0.5}, abs=0.01)


def test_empty_table(spark):
    assert assign_positions(spark.createDataFrame([], SCHEMA)).count() == 0
