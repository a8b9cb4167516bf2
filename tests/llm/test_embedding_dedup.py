"""Near-duplicate vectors against all pairs compared directly."""

import numpy as np

from tavola.llm.components import connected_components
from tavola.llm.embedding_dedup import near_duplicates


def brute_force(rows):
    good = {i: np.array(v, np.float64) for i, v in rows
            if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = sorted(good)
    near = {i: {j for j in ids if j != i and len(good[i]) == len(good[j]) and good[i] @ good[j] >=
                0.95 * np.linalg.norm(good[i]) * np.linalg.norm(good[j])} for i in ids}
    result = {}
    for i, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        result[i] = (len(near.get(i, ())), min(seen), min(seen) == i)
    return result


def test_same_as_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + rng.standard_normal(16) * rng.choice([0.05, 0.25])).astype(np.float32).tolist())
            for i in range(300)]
    rows += [(1000 + i, rows[3][1]) for i in range(50)] + [(2000, [2 * x for x in rows[3][1]])]
    rows += [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] + [1.0] * 15),
             (3004, []), (3005, [1.0, 2.0]), (3006, [1.0, 2.0]), (3007, [float("inf")] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "7 as node", "8 as bucket")
    result = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicates(frame).collect()}
    expected = brute_force(rows)
    assert len(result) == len(rows)
    assert sum(result[i] == expected[i] for i in result) >= 0.98 * len(rows)
    assert all(result[i][0] <= expected[i][0] for i in result)


def test_large_group_is_cut_into_tiles(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (np.ones(8) + rng.standard_normal(8) * 0.01).tolist()) for i in range(3000)]
    result = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {(r["n_links"], r["component_id"]) for r in result} == {(2999, 0)}


def test_empty_and_null_keys(spark):
    schema = "vec_id long, embedding array<float>"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, [1.0]), (None, [1.0])], schema)).collect()
    assert [(r["n_links"], r["component_id"], r["kept"]) for r in rows] == [(0, None, True)] * 2


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500 - i, 500 - i - 1) for i in range(90)] + [(7, 7), (None, 3)]
    edges += [(1000 + i, 999) for i in range(500)]
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == ({i: 0 for i in range(1, 201)} | {i: 410 for i in range(411, 501)}
                     | {i: 999 for i in range(1000, 1500)})
