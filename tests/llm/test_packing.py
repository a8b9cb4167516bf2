"""Packing keeps every id once, in windows within capacity and with little padding."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from tavola.llm import packing as P


@pytest.fixture(scope="module")
def plain():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(P.default_tokenizer())


def test_word_cache_gives_the_tokenizers_ids(plain, spark, data_root):
    texts = [r["text"] or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    texts += ["it's I'M  ＡＢ é　x\u0085y", "a\x1cb", "<|endoftext|> a<|startoftext|>b", "Σας ΣΑΣ İ ŉ", " ", ""]
    texts.append(" ".join(f"{chr(c)}a{chr(c)} B{chr(c)}1" for c in range(33, 0x2100)))
    own = P.WordTokenizer(P.default_tokenizer())
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_round_trip(spark, plain):
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choice(["one", "two's", "trois", "été"]) for _ in range(rng.randrange(400)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "word " * 9000), (1003, "x " * 4095), (None, "no key")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as start", "2 as id").coalesce(2)
    pieces = P.pack(frame, P.default_tokenizer()).collect()
    texts, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        texts[p["doc_id"]].append((p["start"], p["ids"]))
        windows[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text in docs:
        ids = np.frombuffer(b"".join(x for _, x in sorted(texts[i])), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [2]
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= P.CAPACITY
    assert P.pack(frame.limit(0), P.default_tokenizer()).count() == 0


def test_division_is_even():
    lengths = np.random.default_rng(1).integers(1, 1024, 2000)
    window, sums = P.divide(lengths, 260)
    assert (np.bincount(window, lengths, 260) == sums).all() and sums.max() - sums.min() < 0.05 * sums.mean()
    assert len(set(P.fill(lengths).tolist())) <= 1.02 * lengths.sum() / P.CAPACITY + 1
    assert P.divide(np.array([5]), 1)[0].tolist() == [0]


def test_many_short_pieces_make_few_items(monkeypatch):
    items = []
    divide = P.divide
    monkeypatch.setattr(P, "divide", lambda sizes, windows: items.append(len(sizes)) or divide(sizes, windows))
    lengths = np.ones(P.GROUP * P.CAPACITY, np.int64)  # as of empty texts
    window = P.fill(lengths)
    assert max(items) <= 8 * P.GROUP and np.bincount(window).max() <= P.CAPACITY and window.max() < P.GROUP + 2
