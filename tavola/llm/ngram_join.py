"""Near-duplicate documents: a Jaccard join on five-word shingles by chosen paths.

Documents with the same words in the same order form a class and are compared
once.  Each class has a sketch: for many hash functions, the shingle with the
least hash, a shared one with the probability of the Jaccard similarity.

A run splits all classes by one sampled shingle, then splits what is still a
large bucket by another, and so on; classes that stay together are compared.
Runs repeat with other samples until any similar pair has met with the wanted
probability.  Comparing sketches leaves groups of probably similar documents;
within these, whole shingle sets are compared exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.components import connected_components
from tavola.llm.groups import forest, in_groups, tiles

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
DEPTH = 3  # samples on the longest path
SMALL_BUCKET = 64
SKETCH = 64
# Sketches estimate a similarity to 0.05; only pairs six times that below are ruled out.
LEAST_ESTIMATE = 0.5

SKETCH_BLOCK = 8192  # sketches compared at once in a large bucket
# Bytes of shingle sets compared at once in a large group, counting some for each set.
SET_BLOCK, SET_BYTES = 16 << 20, 2048

# A-Z to a-z, other ASCII characters but digits and letters to 0, a separator.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 0 for c in range(256))
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2⁶⁴."""
    return tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, b, np.uint64))])
                 for b in (BASE, pow(BASE, -1, 1 << 64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, in order.  Words are runs of letters and digits,
    A-Z lower-cased; characters beyond ASCII count as letters."""
    raw = (text or "").encode("utf-8", "replace").translate(FOLD)
    found, start = [], 0
    while start < len(raw):  # in pieces, each ending between words
        end = len(raw) if len(raw) - start <= PIECE else raw.find(b"\0", start + PIECE)
        end = len(raw) if end < 0 else end
        letters = np.frombuffer(raw, np.uint8, end - start, start)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], letters != 0, [0]]).astype(np.int8)))
        up, down = _powers(1 << max(14, (end - start).bit_length()))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(letters * up[:len(letters)])])
        found.append(_mixed((sums[edges[1::2]] - sums[edges[::2]]) * down[edges[::2]]))
        start = end + 1
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    size = min(size, len(words))
    if not size:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words[k:len(words) - size + 1 + k]
    return np.unique(_mixed(total))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    factors = np.random.default_rng(11).integers(1, 1 << 63, SKETCH, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(SKETCH, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), 4096):
        hashed = (shingles[start:start + 4096, None] * factors) >> np.uint64(32)
        least = np.minimum(least, hashed.min(axis=0).astype(np.uint32))
    return least


def sketches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, ``class`` (a digest of the words) and ``sketch`` of documents with words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, classes, found = [], [], []
            for doc, body in zip(batch["id"].to_pylist(), batch["text"]):
                words = word_hashes(body.as_py())
                if len(words):
                    ids.append(doc)
                    classes.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest())
                    found.append(_sketch(shingle_set(words)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.schema.field("id").type), pa.array(classes, pa.binary()),
                 pa.array(found, pa.binary())], ["id", "class", "sketch"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, class binary, sketch binary")


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL, depth: int = DEPTH) -> int:
    """Runs after which two sets at ``similarity`` have met with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** depth))


def candidate_buckets(classes: DataFrame, runs: int, depth: int = DEPTH, small: int = SMALL_BUCKET) -> DataFrame:
    """(``bucket``, ``node``) of classes left together at the end of a path, for every run.

    A bucket of up to ``small`` classes ends its path, and so does any after ``depth`` samples.
    """
    def sample(step: int):
        # Which of the sketch's 4-byte values a run looks at in this step.
        place = F.pmod(F.col("run") * depth + step, F.lit(SKETCH)) * 4 + 1
        return F.substring(F.col("sketch"), place, F.lit(4))

    rows = classes.select("node", F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run"), "sketch").select(
        "node", F.col("run").cast("long").alias("bucket"), F.array(*[sample(k) for k in range(depth)]).alias("samples"))
    ended = None
    for step in range(depth):
        rows = rows.withColumn("bucket", F.xxhash64("bucket", F.get("samples", F.lit(step))))
        sizes = rows.groupBy("bucket").count().where(F.col("count") > 1)
        rows = rows.join(sizes, "bucket")
        done = rows if step == depth - 1 else rows.where(F.col("count") <= small)
        ended = done.select("bucket", "node") if ended is None else ended.unionAll(done.select("bucket", "node"))
        rows = rows.where(F.col("count") > small).drop("count")
    return ended


def _sketch_links(group: pa.Table) -> Iterator[pa.RecordBatch]:
    """Edges that connect the rows whose sketches are alike, one per row at most."""
    node = group["node"].to_numpy()
    sketch = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint32).reshape(len(node), SKETCH)
    free, ones, twos = np.arange(len(node)), [], []
    while len(free):
        reached, free = free[:1], free[1:]
        first = reached[0]
        while len(reached) and len(free):  # rows are compared only with those not yet connected
            one, reached = reached[0], reached[1:]
            alike = (sketch[free] == sketch[one]).sum(axis=1) >= LEAST_ESTIMATE * SKETCH
            ones += [node[first]] * int(alike.sum())
            twos += node[free[alike]].tolist()
            reached, free = np.concatenate([reached, free[alike]]), free[~alike]
    if ones:
        yield pa.RecordBatch.from_arrays([pa.array(ones, group["node"].type), pa.array(twos, group["node"].type)],
                                         ["node", "other"])


def _common(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """Numbers of shingles that each set of ``one`` shares with each of ``two``."""
    def places(sets: list[np.ndarray], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        column = np.searchsorted(known, flat := np.concatenate(sets))
        column[column == len(known)] = 0
        here = known[column] == flat
        return row[here], column[here]

    known = np.intersect1d(np.concatenate(one), np.concatenate(two))
    shared = np.zeros((len(one), len(two)), np.float32)
    if not len(known):
        return shared
    (row1, col1), (row2, col2) = places(one, known), places(two, known)
    for start in range(0, len(known), 4096):
        width = min(4096, len(known) - start)
        parts = []
        for n, row, col in ((len(one), row1, col1), (len(two), row2, col2)):
            part = np.zeros((n, width), np.float32)
            here = (col >= start) & (col < start + width)
            part[row[here], col[here] - start] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    return shared


def exact_links(similarity: float):
    """A function for ``in_groups``: each row's links and edges that connect linked rows."""
    def run(group: pa.Table) -> Iterator[pa.RecordBatch]:
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        node, copies, side = (group[c].to_numpy() for c in ("node", "copies", "side"))
        one, two = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        if not len(one) or not len(two):
            return
        sizes = np.array([len(s) for s in sets], np.float64)
        lefts, rights = [], []
        for start in range(0, len(one), 512):
            part = one[start:start + 512]
            common = _common([sets[i] for i in part], [sets[i] for i in two])
            found = np.nonzero(common >= similarity * (sizes[part][:, None] + sizes[two] - common) - 1e-9)
            lefts.append(part[found[0]])
            rights.append(two[found[1]])
        left, right = np.concatenate(lefts), np.concatenate(rights)
        if side[0] == 2:
            left, right = left[left < right], right[left < right]
        links = np.bincount(left, copies[right], len(node)) + np.bincount(right, copies[left], len(node))
        some = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays(
            [pa.array(node[some], group["node"].type), pa.array(node[forest(len(node), left, right)[some]],
                                                                group["node"].type),
             pa.array(links[some].astype(np.int64))], ["node", "other", "links"])
    return run


def with_shingles(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id`` and ``shingles``, the whole sorted set as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [shingle_set(word_hashes(t.as_py())).tobytes() for t in part["text"]]
                yield part.drop_columns(["text"]).append_column("shingles", pa.array(found, pa.binary()))

    rows = docs.select(*[c for c in docs.columns if c != text], F.col(text).alias("text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(run, f"{kept}, shingles binary")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                    recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_links``, ``group_id`` and ``kept``.

    ``n_links`` counts the other documents whose shingle sets have a Jaccard
    similarity of at least ``similarity``; ``group_id`` is the least key
    reachable by links, and ``kept`` tells whether it is the row's own.
    Documents without words, null texts included, and those with a null key
    link with nothing.
    """
    sketched = sketches(docs, key, text).checkpoint()
    classes = sketched.groupBy("class").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.min("sketch").alias("sketch"))
    buckets = candidate_buckets(classes, runs_needed(similarity, recall)).join(classes.select("node", "sketch"), "node")
    alike = connected_components(in_groups(
        tiles(buckets, "bucket", "node", SKETCH_BLOCK), ["bucket", "tile"], _sketch_links,
        f"node {classes.schema['node'].dataType.simpleString()}, other {classes.schema['node'].dataType.simpleString()}"))
    members = alike.unionAll(alike.select(F.col("component").alias("node"), "component").distinct())

    bodies = docs.select(F.col(key).alias("node"), F.col(text).alias("text")).join(
        members.join(classes.select("node", "copies"), "node"), "node")
    sets = with_shingles(bodies, "node", "text")
    sets = tiles(sets, "component", "node", SET_BLOCK, F.length("shingles") + SET_BYTES)
    found = in_groups(sets, ["component", "tile"], exact_links(similarity),
                      f"node {classes.schema['node'].dataType.simpleString()}, "
                      f"other {classes.schema['node'].dataType.simpleString()}, links long").checkpoint()

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = (classes.select("class", "node", "copies").join(links, "node", "left")
              .join(connected_components(found.select("node", "other")), "node", "left")
              .select("class", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "node").alias("group_id")))
    linked = (sketched.select("id", "class").join(groups, "class")
              .where((F.col("n_links") > 0)).groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("group_id").alias("group_id")))
    return (docs.select(F.col(key).alias("id")).join(linked, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("group_id", "id").alias("group_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("group_id"))))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document, that of the least key, of each group of near duplicates."""
    extra = near_duplicates(docs, key, text).where(~F.col("kept")).select(key)
    return docs.join(extra, key, "left_anti").select(*docs.columns)


def ngram_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
