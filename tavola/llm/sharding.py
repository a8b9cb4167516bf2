"""Writing documents to shards in a random order: an external shuffle in two passes.

The first pass scatters rows over buckets by a seeded hash, each small enough
for one task's memory.  The second shuffles each bucket (Fisher-Yates) and
writes it.  Buckets one after another make up one random order of all rows,
which is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.groups import in_groups
from tavola.sources.store import shared_root

SHARDS = 40
BUCKET_BYTES = 32 << 20
ROW_BYTES = 16  # counted for a row besides its text
SEED = 17


def row_size(text: Column) -> Column:
    """Bytes of a text in UTF-8, none for null, and those of its row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, text: str = "text",
                 bucket_bytes: int = BUCKET_BYTES, seed: int = SEED) -> None:
    """Write ``docs`` to the new folder ``path``, as Parquet in a folder for each shard.

    Adds ``shard`` and ``slot``, a row's place in its shard from 0; columns of these
    names in ``docs`` are replaced.  The order depends on the seed and the rows
    alone.  Rows that are equal in every column are interchangeable and go to
    one bucket.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(row_size(F.col(text)))).first()[0] or 0
    at_least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # so that all cores have work
    buckets = max(at_least, -(-total // bucket_bytes))
    mixed = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])
    scattered = docs.withColumn("_mixed", mixed).withColumn(
        "_bucket", F.pmod(F.xxhash64("_mixed"), F.lit(buckets)).cast("int"))
    counts = np.zeros(buckets, np.int64)  # one number per bucket
    for row in scattered.groupBy("_bucket").count().toLocalIterator():
        counts[row["_bucket"]] = row["count"]
    columns, rows, before = docs.columns, int(counts.sum()), np.cumsum(counts) - counts

    def shuffled(bucket: pa.Table) -> Iterator[pa.RecordBatch]:
        number = bucket["_bucket"][0].as_py()
        # Rows arrive in any order; sorted first, the same seed always gives the same result.
        order = np.argsort(bucket["_mixed"].to_numpy(), kind="stable")
        order = order[np.random.default_rng([seed, number]).permutation(len(order))]
        place = before[number] + np.arange(len(order))
        shard = place * shards // rows
        slot = place + (-shard * rows) // shards  # less the first place of the shard
        for start in range(0, len(order), 2000):
            part = slice(start, start + 2000)
            yield from (bucket.take(order[part]).select(columns)
                        .append_column("shard", pa.array(shard[part], pa.int32()))
                        .append_column("slot", pa.array(slot[part], pa.int64())).combine_chunks().to_batches())

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    (in_groups(scattered, ["_bucket"], shuffled, f"{schema}, shard int, slot long")
     .write.partitionBy("shard").parquet(path))


def sharding_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to shards; where each one went, read back from them."""
    path = f"{shared_root(spark)}/shards-{uuid.uuid4().hex}"
    write_shards(spark.read.parquet(f"{root}/documents.parquet"), path)
    return spark.read.schema("doc_id long, text string, slot long, shard int").parquet(path).select(
        "doc_id", row_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
