"""Near-duplicate embeddings by random-hyperplane hashing.

Each vector's signs against random hyperplanes give it one bucket in each of
several tables; similar vectors share a bucket in at least one of them almost
surely.  Within buckets the cosine is computed exactly, and linked vectors are
joined into components.

At the default of 12 planes and 24 tables, two vectors at a cosine of 0.95 meet
with probability 0.9996, and closer ones more often still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.components import connected_components
from tavola.llm.groups import forest, in_groups, tiles

COSINE = 0.95
PLANES = 12
TABLES = 24
SEED = 7


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors, in double precision, from lists of equal length."""
    values = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = values.reshape(len(vectors), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _buckets(unit: np.ndarray, planes: int, tables: int, seed: int) -> np.ndarray:
    """Bucket of each vector in each table."""
    normals = np.random.default_rng(seed).standard_normal((unit.shape[1], tables * planes))
    signs = (unit @ normals > 0).reshape(len(unit), tables, planes)
    return signs @ (1 << np.arange(planes))


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, planes: int = PLANES, tables: int = TABLES,
                    seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Links among distinct vectors: (``node``, ``links``) and edges (``node``, ``other``).

    ``vectors`` has ``node``, ``vector`` and ``copies``; ``links`` counts the copies
    of all vectors linked with the node's.  The edges connect what is linked,
    but are no more than the vectors compared.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            sizes = np.asarray(pc.list_value_length(table["vector"]))
            for size in np.unique(sizes):
                part = table.filter(pa.array(sizes == size))
                found = _buckets(_matrix(part["vector"]), planes, tables, seed)
                for start in range(0, tables):
                    names = (found[:, start] * tables + start) * 100_000 + int(size)
                    yield from part.append_column("bucket", pa.array(names)).append_column(
                        "round", pa.array(np.full(len(part), start, np.int32))).to_batches()

    def linked(group: pa.Table) -> Iterator[pa.RecordBatch]:
        unit, side = _matrix(group["vector"]), group["side"].to_numpy()
        one, two = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        left, right = np.nonzero(unit[one] @ unit[two].T >= cosine)
        left, right = one[left], two[right]
        if side[0] == 2:
            left, right = left[left < right], right[left < right]
        if not len(left):
            return
        table = group["round"][0].as_py()
        if table:  # pairs that met in an earlier table are counted there
            found = _buckets(unit, planes, tables, seed)[:, :table].astype(np.int16)
            new = np.concatenate([~(found[left[i:i + 100_000]] == found[right[i:i + 100_000]]).any(axis=1)
                                  for i in range(0, len(left), 100_000)])
            left, right = left[new], right[new]
        node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        links = (np.bincount(left, copies[right], len(node)) + np.bincount(right, copies[left], len(node)))
        some = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays(
            [pa.array(node[some]), pa.array(node[forest(len(node), left, right)[some]]),
             pa.array(links[some].astype(np.int64))], ["node", "other", "links"])

    placed = vectors.select("node", "vector", "copies").mapInArrow(
        hashed, "node long, vector array<float>, copies long, bucket long, round int")
    found = in_groups(tiles(placed, "bucket", "node"), ["bucket", "tile"], linked,
                      "node long, other long, links long").checkpoint()
    return found.groupBy("node").agg(F.sum("links").alias("links")), found.select("node", "other")


def near_duplicates(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    cosine: float = COSINE) -> DataFrame:
    """One row per row of ``embeddings``: its links, its component, and whether it is kept.

    ``n_links`` counts the other rows at ``cosine`` or above; ``component_id`` is
    the least key reachable by links, and the row with that key is kept.
    Rows whose vector is null, empty, zero or holds a null or non-finite
    number, or whose key is null, link with nothing.  Vectors of different
    lengths never link.  Equal vectors are compared once for all.
    """
    rows = embeddings.select(F.col(key).alias("id"), F.col(vector).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = (rows.where(F.col("vector").isNotNull()).groupBy("vector")
                .agg(F.min("id").alias("node"), F.count("*").alias("copies")).checkpoint())
    links, edges = similar_vectors(distinct, cosine)
    classes = (distinct.join(links, "node", "left").join(connected_components(edges), "node", "left")
               .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    return (rows.join(classes, "vector", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def embedding_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups among all embeddings."""
    return near_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))
