"""Benchmark overlap against a brute-force count of windows."""

import hashlib
import random
import re

from tavola.llm import decontamination as D

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, passage in items:
        w = words(passage)
        n = min(13, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(own) - n + 1 if n else 0):
            if tuple(own[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return (len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
            bool(hit) and 20 * len(hit) >= len(own))


def test_same_as_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["ab", "Éa", "éa", "c1", "D", "x", "yy", "zz"]
    def text(n):
        return " ".join(rng.choice(vocabulary) + rng.choice(["", ",", " -"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([13, 14, 40, 5, 1, 12])] + [(6, None), (7, "--"), (8, text(20))]
    items[4] = (4, "unique")
    items.append((8, items[8][1]))  # a repeated row
    docs = [(i, text(rng.randrange(60))) for i in range(60)]
    docs += [(100 + i, f"{text(k)} {items[j][1]} {text(4)}") for i, (k, j) in
             enumerate((k, j) for k in range(9) for j in (0, 1, 2, 3, 4, 5, 8))]
    docs += [(500, None), (501, ""), (502, "?!"), (503, items[2][1].upper()), (503, items[2][1].upper()),
             (None, items[0][1]), (504, "word " * 30_000 + items[1][1])]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    result = D.contamination(*tables).collect()
    key = lambda r: (r[0] is None, r)
    expected = sorted(((d, *brute_force(t, items)) for d, t in docs), key=key)
    assert sorted((tuple(r) for r in result), key=key) == expected
    order = lambda rows: sorted(map(repr, rows.collect()))
    assert order(D.find_overlaps(*tables, part_bytes=4000)) == order(D.find_overlaps(*tables))  # scanned in parts


def test_only_contaminated_documents_go(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame(
        [(1, passage, 7), (2, "clean text", 7), (None, passage, 1), (None, "other", 2), (3, None, 3),
         (4, passage[:60] + " x" * 1000, 4)], "doc_id long, text string, row int")
    kept = D.remove_contaminated(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(r["text"] or "" for r in kept.collect()) == sorted(["clean text", "other", "", passage[:60] + " x" * 1000])


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    assert D.contamination(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a")], items)).count() == 0
    row = D.contamination(spark.createDataFrame([(1, "a b")], docs), spark.createDataFrame([], items)).first()
    assert tuple(row)[:4] == (1, 2, 0, 0) and not row["contaminated"]
