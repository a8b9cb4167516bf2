"""Mixes come near their targets, follow their schedules and stay the same."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tavola.llm import mixing as M


def expected_targets(sizes, weights, most=3):
    """Targets by sharing out the excess again and again."""
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_weight = sum(w for s, w in weights.items() if s not in full)
        share = {s: most * sizes[s] if s in full else rest * weights[s] / open_weight for s in sizes}
        above = {s for s in sizes if s not in full and share[s] > most * sizes[s]}
        if not above:
            return share
        full |= above


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    names = ["a", "B", "é", None, "zz", "tiny", "b"]
    rows = [(i, rng.choices(names, [40, 5, 5, 10, 8, 1, 20])[0], " ".join(["w"] * rng.randrange(60)), i % 3) for i in range(3000)]
    rows += [(5000, "a", "w\t" * 20_000, 0), (5001, "empty", "", 0), (5002, "empty", None, 0), (None, "a", "one two", 0)] + [(7, "b", "x y", 1)] * 5
    return spark.createDataFrame(rows, "doc_id long, source string, text string, time int")


def sized(docs):
    return docs.select("doc_id", "source", M.word_count(F.col("text")).alias("size"))


def test_targets_and_words_taken(docs):
    rows = M.place(sized(docs), M.plan(sized(docs)), bucket_rows=20).collect()
    assert len(rows) == 3009
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
        assert len(r["times"]) == (-(-r["taken"] // r["size"]) if r["size"] else 0) and all(0 <= t <= 1 for t in r["times"])
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None]
    target = expected_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
    assert {s: taken[s] for s in sizes} == {s: round(target[s]) for s in sizes}


def test_order_follows_the_schedules(spark):
    docs = spark.range(8000).selectExpr("id doc_id", "if(id % 2 = 0, 'one', 'two') source", "'some words' text")
    plan = spark.createDataFrame([("one", [(0.0, 1.0), (1.0, 0.0)]), ("two", [(0.0, 0.0), (0.5, 0.5), (1.0, 1.0)])],
                                 f"source string, schedule {M.KNOTS}")
    mixed = M.mix(docs, plan)
    assert mixed.columns == ["doc_id", "source", "text", "time", "words"]
    rows = mixed.collect()
    assert len(rows) == 8000 and [r["time"] for r in rows] == sorted(r["time"] for r in rows)
    for part in range(8):
        share = sum(r["source"] == "one" for r in rows[part * 1000:(part + 1) * 1000]) / 1000
        assert share == pytest.approx(1 - (part + 0.5) / 8, abs=0.03)


def test_reruns_agree(docs):
    one, two = (sorted(map(repr, M.mix(d).collect())) for d in (docs, docs.repartition(7)))
    assert one == two


def test_odd_mixes(spark, docs):
    assert M.mix(docs.limit(0)).count() == 0
    assert M.mix(docs.where("source = 'empty'")).count() == 0
    assert {r["source"] for r in M.mix(docs, spark.createDataFrame([("é", [(0.0, 1.0), (1.0, 1.0)])], f"source string, schedule {M.KNOTS}"))
            .select("source").distinct().collect()} == {"é"}
