"""Connected components of graphs that fit on no single machine.

Alternates two steps until nothing changes: every node hands its larger
neighbours, then its smaller ones, to the least node it knows.  Each pass
shrinks the paths to the least node by a constant factor, so a few passes do.
A hub's links are never gathered: its minimum is aggregated, then joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _relinked(links: DataFrame) -> DataFrame:
    """Each link (node, other) replaced by (other, least neighbour of node)."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """The ``component`` (its least node) of every ``node`` but the least ones.

    ``edges`` has two columns of comparable values; loops and edges with nulls
    say nothing and are passed over.  Nodes missing in the result are the
    least of their component, or alone.
    """
    one, two = edges.columns
    links = edges.select(F.greatest(one, two).alias("node"), F.least(one, two).alias("other")).where(
        F.col(one).isNotNull() & F.col(two).isNotNull() & (F.col(one) != F.col(two))).distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % 1_000_003),
                        F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == state or not now[0]:
            return links.select("node", F.col("other").alias("component"))
        state = now
        both = links.unionAll(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_relinked(both).where(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())
        smaller = _relinked(larger)
        links = (smaller.select("node", F.col("least").alias("other"))
                 .unionAll(smaller.where(F.col("other") != F.col("least"))
                           .select(F.col("other").alias("node"), F.col("least").alias("other")))
                 .distinct().checkpoint())
