"""SimHash groups against a pairwise comparison of all documents."""

import random

import pytest
import xxhash

from chainlens.operators.components import connected_components
from chainlens.llm.neardup import keep_first_copies, near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def plain_fingerprint(text, width=3):
    words = [w for w in (text or "").encode().lower().split()]
    runs = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a] = group[b]
                    changed = True
    return group


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: random words, copies with a few words changed, and odd ones.
    rng = random.Random(5)
    texts = [None, "", " \t\n", "One", "ONE", "a b c\x85d", "x " * 40_000, "x " * 40_000]
    for _ in range(12):
        words = [rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(150)]
        texts.append(" ".join(words))
        for _ in range(5):
            words[rng.randrange(150)] = "changed"
            texts.append("  ".join(words).upper())
    return [(i * 3 + 1, t, "clash") for i, t in enumerate(texts)]


def test_groups_equal_pairwise_comparison(spark, rows):
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    expected = plain_groups(prints)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert len(set(expected.values())) < len({*prints.values()})


def test_one_document_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = keep_first_copies(docs)
    assert kept.columns == docs.columns
    groups = plain_groups({i: plain_fingerprint(t) for i, t, _ in rows})
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1300)] + [(5, 5), (1000, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {
        **{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(1000, 1300)}}
