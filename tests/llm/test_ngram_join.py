"""Near-duplicate documents against all pairs of shingle sets."""

import random
import re

from tavola.llm import ngram_join as J


def shingles(text):
    w = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(5, len(w))
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()


def brute_force(rows):
    sets = [shingles(t) if i is not None else set() for i, t in rows]
    near = [{b for b in range(len(rows)) if a != b and sets[a] and sets[b] and
             len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in range(len(rows))]
    result = {}
    for a, (i, _) in enumerate(rows):
        seen, todo = {a}, [a]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        least = min((rows[b][0] for b in seen), key=lambda x: (x is None, x))
        result[i] = (len(near[a]), least, least == i)
    return result


def test_same_as_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    rows = []
    for group in range(40):
        base = [rng.choice(words) for _ in range(rng.randrange(3, 120))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = [rng.choice(words) if rng.random() < rng.choice([0, 0.01, 0.03]) else w for w in base]
            rows.append((len(rows), rng.choice([" ", ", "]).join(copy)))
    common = " ".join(words[:30])
    rows += [(len(rows) + i, f"{common} " + " ".join(rng.choice(words) for _ in range(20))) for i in range(150)]
    rows += [(5000, None), (5001, ""), (5002, "?!"), (5003, "One two"), (5004, "one, TWO"), (None, rows[0][1]),
             (6000, "long " * 400_000), (6001, "long " * 400_001)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "2 as copies")
    result = {r["doc_id"]: (r["n_links"], r["group_id"], r["kept"]) for r in J.near_duplicates(frame).collect()}
    expected = brute_force(rows)
    assert len(result) == len(rows)
    assert {i: x for i, x in result.items() if x != expected[i]} == {}


def test_large_group_of_near_copies(spark):
    rng = random.Random(4)
    base = [f"a{i}" for i in range(200)]
    rows = []
    for i in range(2500):
        copy = list(base)
        copy[rng.randrange(200)] = f"b{i}"
        rows.append((i, " ".join(copy)))
    result = J.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["n_links"], r["group_id"]) for r in result} == {(2499, 0)}


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(3, text, 1), (2, text + " x", 2), (9, "other", 3), (None, text, 4), (7, None, 5)],
                                 "doc_id long, text string, copies int")
    kept = J.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["copies"] for r in kept.collect()) == [2, 3, 4, 5]
    assert J.near_duplicates(docs.limit(0)).count() == 0
