"""Collocations equal those of a plain count over the same texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tavola.llm import collocations as C


def brute_force(rows, least, reported):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for at in range(len(words) - size + 1):
                    counts[lang, tuple(words[at:at + size])] += 1
    found = {}
    long = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    for (lang, words), a in long.items():
        inside = [b for (other, more), b in long.items() if other == lang and len(more) > len(words)
                  and any(more[i:i + len(words)] == words for i in range(len(more) - len(words) + 1))]
        if any(100 * b >= 80 * a for b in inside):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((2_000_000 * a // (l + r), k, l, r))
        score, _, l, r = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                  for lang, rows in found.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:reported], 1))


def result(spark, rows, least, reported=2000):
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as count", "2 as phrase", "3 as key")
    phrases = C.frequent_phrases(docs.repartition(3), least=least)
    totals = {r["lang"]: r["count"] for r in phrases.where("phrase = ''").collect()}
    found = C.strongest(C.collocations(phrases), reported).collect()
    return sorted((r["lang"], r["rank"], r["phrase"], r["count"], r["l"], r["r"], totals[r["lang"]], r["score"]) for r in found)


@pytest.mark.parametrize("held,wide", [(C.HELD, C.WIDE), (200, 5)])
def test_equals_brute_force(spark, monkeypatch, held, wide):
    for name, value in (("HELD", held), ("WIDE", wide)):
        monkeypatch.setattr(C, name, value)
    rng = random.Random(4)
    usual = ["new", "York", "city", "de", "été", "a", "b", "x y", "Ärger", " ", "of the", "in spite of the", "ABC"]
    rows = [("".join(rng.choice(usual) + rng.choice([" ", " ", "\t ", ". ", ",", "\n"]) for _ in range(rng.randrange(60))),
             rng.choice(["en", "en", "fr", None, "und"])) for _ in range(150)]
    rows += [(None, "en"), ("", None), (" . ,", "de"), ("again " * 500, "en"), ("one two", "")] + [("same text here", "es")] * 40
    for least, reported in ((30, 2000), (5, 7)):
        assert result(spark, rows, least, reported) == brute_force(rows, least, reported)


def test_long_texts_are_read_in_parts(monkeypatch):
    texts = ["One two, three four five six. seven\n", "no break in this one at all\n", "\n"]
    batch = pa.RecordBatch.from_pydict({"text": pa.array([t.encode() for t in texts]), "seed": [1, 2, 1]})
    whole = list(C._words(batch))
    monkeypatch.setattr(C, "CHUNK", 10)
    parts = list(C._words(batch))
    assert len(whole) == 1 and len(parts) == 3
    assert np.concatenate([p[3] for p in parts]).tolist() == whole[0][3].tolist() and len(whole[0][3]) == 14


def test_empty_table(spark):
    assert result(spark, [], 30) == []


def test_scores_stay_exact_beyond_64_bits(spark):
    many = 9_000_000_000_000_001
    phrases = spark.createDataFrame([("en", "a", many), ("en", "b", many + 1), ("en", "a b", many - 1)],
                                    "lang string, phrase string, count long")
    assert C.collocations(phrases).first()["score"] == 2_000_000 * (many - 1) // (2 * many + 1)
