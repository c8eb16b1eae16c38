"""Token files against the tokenizer's own output for whole texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chainlens.llm import tokens
from chainlens.llm.tokens import Encoder, TokenShard, read_tokens, write_tokens

PARTS = ["a", "B", "zebra", "'s", "'LL", "'", "é", "É", "́", "ß", "İ", "Σ", " ", "\t", "\n", "\x1c", "\x85", "\xa0", "1", "٣",
         "²", ".", "!!", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "漢字", "😀", "\x00", "-", "한", "하", "‍", "ﬁ"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_pieces_give_the_ids_of_the_whole_text(path):
    rng = random.Random(3)
    texts = [None, "", " "] + ["".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(3000)]
    with open(path, encoding="utf-8") as file:
        ids, stops = Encoder(file.read()).documents(pa.array(texts), 1)
    tokenizer = Tokenizer.from_file(path)
    assert [own.tolist() for own in np.split(ids, stops)[:-1]] == [expected(tokenizer, t) for t in texts]


def test_files_hold_every_document_in_id_order(spark, path, monkeypatch):
    # Made-up rows: no order, null and empty texts, a long one, repeated ids and a row without an id.
    rows = [(i * 37 % 400, f"Doc {i} it's " * (i % 9), "x") for i in range(400)]
    rows += [(500, None, "x"), (501, "", "x"), (502, "word " * 50_000, "x"), (7, "again", "x"), (7, "again", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    monkeypatch.setattr(tokens, "SHARD_BYTES", 2000)
    files = write_tokens(docs, path)
    found = sorted(read_tokens(files).collect(), key=lambda r: r.start)
    tokenizer, at = Tokenizer.from_file(path), 0
    texts = {}
    for i, t, _ in rows:
        texts.setdefault(i, []).append(expected(tokenizer, t))
    for r in found:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert r.start == at and ids in texts[r.doc_id]
        texts[r.doc_id].remove(ids)
        at += len(ids)
    assert not any(texts.values()) and [r.doc_id for r in found[1:]] == sorted(r.doc_id for r in found[1:])
    listed = files.collect()
    assert len(listed) > 10 and sum(r.documents for r in listed) == len(rows) and sum(r.tokens for r in listed) == at
    shard = TokenShard.read(listed[0].file)
    assert shard.tokens.count(1) == listed[0].documents and shard.tokens.find(1).tolist() == (shard.stops - 1).tolist()


def test_empty_table(spark, path):
    assert read_tokens(write_tokens(spark.createDataFrame([], "doc_id long, text string"), path)).count() == 0
