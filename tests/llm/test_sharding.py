"""Shards hold every row once, in a random order, evenly."""

from collections import Counter

from tavola.llm.sharding import write_shards


def shards(spark, docs, path, **options):
    write_shards(docs, path, **options)
    return spark.read.parquet(path)


def test_round_trip(spark, tmp_path):
    rows = [(i, f"text {i}" if i % 7 else None, i) for i in range(1003)] + [(5, "same", 0)] * 20 + [(None, "é" * 5000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int").withColumnRenamed("slot", "other")
    found = shards(spark, docs, f"{tmp_path}/a", shards=7, bucket_bytes=4000)
    result = found.collect()
    assert Counter((r["doc_id"], r["text"], r["other"]) for r in result) == Counter(rows)
    sizes = Counter(r["shard"] for r in result)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in result if r["shard"] == shard) == list(range(size))
    again = shards(spark, docs.repartition(3), f"{tmp_path}/b", shards=7, bucket_bytes=4000).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, result))
    order = [r["doc_id"] for r in sorted(result, key=lambda r: (r["shard"], r["slot"])) if r["doc_id"] is not None]
    steps = sum(abs(a - b) for a, b in zip(order, order[1:])) / len(order)
    assert 250 < steps < 420  # a third of the range if the order is random


def test_clashing_names_and_few_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", 9, 9)], "doc_id long, text string, slot int, shard int")
    rows = shards(spark, docs, f"{tmp_path}/a").collect()
    assert [(r["doc_id"], r["shard"], r["slot"]) for r in rows] == [(1, 0, 0)]
    write_shards(docs.limit(0), f"{tmp_path}/b")
