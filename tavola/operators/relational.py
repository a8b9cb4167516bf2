"""Joins, rankings and totals written to survive skewed keys.

One customer or courier may hold a large share of all rows.  Window
functions partitioned by such a key put all of its rows in one task, so the
helpers here aggregate first (partial aggregation happens before the
shuffle) and window only over the small aggregated rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Most rows that a task should hold at once, about.
ROWS_A_TASK = 1_000_000
# Most bytes that a task should read where narrow rows are shuffled, some two million of them.
NARROW_PART = "16m"
# Tasks over which each value of a very frequent key is spread.
SPREAD = 16


def dealt(df: DataFrame, *keys: str, like: DataFrame | None = None) -> DataFrame:
    """``df`` dealt by ``keys``, which must not be skewed, over enough tasks for its rows.

    Left to itself Spark joins small shuffled parts by their bytes, and few bytes hold many
    narrow rows; here the number of tasks grows with the rows, so their memory does not.
    Joins and aggregates by these keys need no further shuffle.  The rows are counted, which is
    quick for a stored table; for a computed ``df``, name a stored one of about its size as ``like``.
    Rows that ``dealt_once`` keeps by these keys stay where they are.
    """
    if getattr(df, "_dealt_by", None) == keys:
        return df
    rows = (df if like is None else like).count()
    spark = df.sparkSession
    if rows <= ROWS_A_TASK * spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)  # Spark may join small parts
    # With fewer parts than the session's number, joins would shuffle the rows anew.
    return df.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_A_TASK)), *keys)


@contextmanager
def dealt_once(df: DataFrame, key: str, *order: str) -> Iterator[DataFrame]:
    """Within the block, ``df`` dealt by ``key`` as by ``dealt``, sorted by it and ``order``, and kept.

    For runs that compute many answers by the same key: rows are shuffled and sorted for the first
    one only, and the others read them as they lie.  They are kept in memory or on the executors' disks.
    """
    kept = dealt(df, key).sortWithinPartitions(key, *order).persist()
    kept._dealt_by = (key,)
    try:
        yield kept
    finally:
        kept.unpersist()


@contextmanager
def enough_tasks(spark: SparkSession, *tables: DataFrame) -> Iterator[None]:
    """Within the block, shuffles have more tasks for more rows in the largest of the stored ``tables``.

    For runs that store many answers: their joins, sorts and aggregates then hold about the
    same number of rows in a task however large the tables are.  The session's settings come back afterwards.
    """
    parts, part_size = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {key: spark.conf.get(key) for key in (parts, part_size)}
    rows = max(table.count() for table in tables)
    try:
        if rows > ROWS_A_TASK * spark.sparkContext.defaultParallelism:
            spark.conf.set(parts, str(max(int(before[parts]), -(-rows // ROWS_A_TASK))))
            spark.conf.set(part_size, NARROW_PART)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def join_spread(df: DataFrame, found: DataFrame, key: str, like: DataFrame) -> DataFrame:
    """``df`` left-joined to ``found`` on a ``key`` with few values, some of them very frequent.

    Rows of one value are spread over ``SPREAD`` parts, each with a copy of the value's matches;
    rows without a value match nothing and are spread freely.  Parts are dealt over enough tasks for
    the rows of ``like``, a stored table of about the size of ``df``.
    """
    parts = F.when(F.col(key).isNull(), F.lit(1 << 16)).otherwise(F.lit(SPREAD))
    copies = found.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SPREAD - 1).cast("bigint"))))
    return (dealt(df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), parts.cast("bigint"))), key, "_part", like=like)
            .join(copies, [key, "_part"], "left").drop("_part"))


def earliest_join_dates(members: DataFrame) -> DataFrame:
    """customer_id → join_date, the earliest non-null join date per customer.

    Customers whose join dates are all null are not members and are absent.
    """
    return (members.where(F.col("join_date").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("join_date").alias("join_date")))


def top_one_per_group(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per ``keys`` under ``order`` (which must break all ties).

    Use on already-aggregated rows; Spark plans it as a window group limit,
    keeping only the leading row per group before the final sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_pos", F.row_number().over(w))
            .where(F.col("_pos") == 1).drop("_pos"))


def rank_by_counting(df: DataFrame, keys: list[str], order_col: str,
                     out_col: str, nulls_first: bool = True) -> DataFrame:
    """Add ``RANK()`` of ``order_col`` within ``keys`` without a window over all rows.

    Equal values share a rank and leave gaps (1, 1, 3).  The rank of a value
    is one plus the number of rows with a smaller value, so equal rows are
    first counted; only the counts are windowed, then repeated as often as
    the rows were there.  A hot key's window therefore holds its distinct
    rows only.  Null values sort first when ``nulls_first``.
    """
    counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(order_col).asc_nulls_first() if nulls_first else F.col(order_col).asc_nulls_last()
    up_to = F.sum("_n").over(Window.partitionBy(*keys).orderBy(order))  # equal values included
    equal = F.sum("_n").over(Window.partitionBy(*keys, order_col).orderBy(order))
    return (counts.withColumn(out_col, (up_to - equal + 1).cast("int"))
            .select(*df.columns, out_col, F.explode(F.sequence(F.lit(1).cast("bigint"), "_n")).alias("_copy")).drop("_copy"))


def with_grand_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the single row of ``total`` to every row of ``df``.

    ``total`` must be a global aggregate (exactly one row), so the broadcast
    is bounded by construction; this replaces an unpartitioned window, which
    Spark would run in a single task.
    """
    return df.crossJoin(F.broadcast(total))
