"""Helpers for operators that compare rows within groups.

Groups may be of any size: ``tiles`` cuts large ones into blocks and lists the
pairs of blocks, so that no task ever holds more than two blocks of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1024


def tiles(rows: DataFrame, group: str, member: str, block: int = BLOCK, weight: Column | None = None) -> DataFrame:
    """``rows`` of groups with two or more of them, once for every tile they are in.

    A block holds about ``block`` rows or, given the ``weight`` of each, about as
    many as weigh that much.
    Adds ``tile`` (an array naming the two blocks compared) and ``side``: 0 for
    rows of the first block, 1 for the second, 2 if a block is compared with
    itself.  Every two rows of a group meet in exactly one tile.
    """
    total = F.count("*") if weight is None else F.sum(weight)
    sizes = (rows.groupBy(group).agg(F.count("*").alias("count"), total.alias("total"))
             .where(F.col("count") > 1))
    blocks = F.ceil(F.col("total") / block).cast("int")
    own = F.pmod(F.xxhash64(member), blocks).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.array(F.least("own", other), F.greatest("own", other)).alias("tile"),
        F.when(other == F.col("own"), 2).when(F.col("own") < other, 0).otherwise(1).alias("side")))
    return (rows.join(sizes, group).withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("part", F.explode(parts)).select(*rows.columns, "part.tile", "part.side"))


def in_groups(rows: DataFrame, keys: list[str], function: Callable[[pa.Table], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """Call ``function`` with the rows of each group, as an Arrow table, in turn.

    Rows are dealt out and sorted by ``keys``; groups stream past one by one, so
    millions of small ones cost little.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            marks = batch.column(batch.schema.get_field_index("_group")).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(marks[1:] != marks[:-1]) + 1).tolist(), len(marks)]
            for start, end in zip(cuts, cuts[1:]):
                if held and marks[start] != last:
                    yield from function(pa.concat_tables(held))
                    held = []
                held.append(table.slice(start, end - start))
                last = marks[start]
        if held:
            yield from function(pa.concat_tables(held))

    marked = rows.withColumn("_group", F.xxhash64(*keys))
    return marked.repartition("_group").sortWithinPartitions("_group").mapInArrow(run, schema)


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the first row connected to it by the given links."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            return root
