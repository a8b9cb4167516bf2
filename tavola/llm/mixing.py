"""Mixing sources to target weights that change during training.

Each source has a schedule: its weight at some times from 0, the start of
training, to 1, its end, with straight lines between.  The area under it is the
source's share of all words.  A source never gives more than ``most`` times
what it has; what it can't give is shared among the others by weight.

The documents of a source stand in a random order, one after another and over
again until its share is reached.  The words before a document are matched with
the area under the schedule: where the area reaches the same part of its whole,
there the document is due.  Sorted by these times, the documents of all sources
make up the training data, and at every time sources appear by their weights then.

All of it is DataFrame functions.  The running sums are taken within buckets of
each source's random order, and over the buckets' own sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MOST = 3
SEED = 11
BUCKET_ROWS = 50_000
# Three kinds of schedules, of areas 5, 2 and 1: large sources early, small ones late.
SCHEDULES = [[(0.0, 6.0), (1.0, 4.0)], [(0.0, 2.0), (1.0, 2.0)], [(0.0, 0.5), (0.5, 0.5), (1.0, 2.5)]]
KNOTS = "array<struct<time:double,weight:double>>"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _area(knots: Column) -> Column:
    """Area under a schedule."""
    return F.aggregate(F.sequence(F.lit(1), F.size(knots) - 1), F.lit(0.0), lambda total, i: total + _trapezium(knots, i))


def _trapezium(knots: Column, i: Column) -> Column:
    one, two = F.get(knots, i - 1), F.get(knots, i)
    return (two["time"] - one["time"]) * (one["weight"] + two["weight"]) / 2


def time_of(knots: Column, part: Column) -> Column:
    """When the area under a schedule reaches ``part`` of its whole."""
    wanted = part * _area(knots)
    # The stretch before which the area is still too small, and the area up to there.
    state = F.aggregate(
        F.sequence(F.lit(1), F.size(knots) - 1), F.struct(F.lit(0.0).alias("area"), F.lit(1).alias("at")),
        lambda found, i: F.when(
            (found["at"] == i) & (found["area"] + _trapezium(knots, i) < wanted) & (i < F.size(knots) - 1),
            F.struct((found["area"] + _trapezium(knots, i)).alias("area"), (i + 1).alias("at"))).otherwise(found))
    one, two = F.get(knots, state["at"] - 1), F.get(knots, state["at"])
    rest, width = F.greatest(wanted - state["area"], F.lit(0.0)), two["time"] - one["time"]
    slope = F.try_divide(two["weight"] - one["weight"], width)
    root = F.sqrt(F.greatest(one["weight"] * one["weight"] + 2 * slope * rest, F.lit(0.0)))
    return F.least(one["time"] + F.coalesce(F.try_divide(2 * rest, one["weight"] + root), F.lit(0.0)), two["time"])


def in_turn(sources: DataFrame, schedules: list[list[tuple[float, float]]] | None = None, source: str = "source") -> DataFrame:
    """``sources`` with ``schedule``: the given ones in turn, by code point of the name, null last."""
    kinds = F.array(*[F.array(*[F.struct(F.lit(float(t)).alias("time"), F.lit(float(w)).alias("weight")) for t, w in knots])
                      for knots in schedules or SCHEDULES]).cast(f"array<{KNOTS}>")
    turn = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    return sources.withColumn("schedule", F.get(kinds, turn % F.size(kinds)))


def targets(sources: DataFrame, most: int = MOST) -> DataFrame:
    """``sources`` with ``target``, the words each gives.

    They have ``source``, ``source_size``, their words, and ``schedule``.  Together they give as
    many words as they have, unless all that have a weight run out.  There is one row for each source, so these
    few rows are worked on together.
    """
    area = sources.withColumn("area", _area(F.col("schedule")))
    # By how soon a source runs out as all shares rise together.
    limit = F.col("source_size") * most
    runs_out = F.coalesce(F.try_divide(limit, "area"), F.lit(float("inf")))
    order = Window.orderBy("runs_out", "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shares = area.withColumn("runs_out", runs_out).withColumn("place", F.row_number().over(order)).withColumn(
        # Words for each unit of area if all sources before this one have run out.
        "level", F.try_divide(F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)),
                              F.sum("area").over(onward)))
    # Only from the first source that doesn't run out do levels hold.
    level = F.min(F.when(F.col("level") <= F.col("runs_out"), F.struct("place", "level"))).over(everything)["level"]
    return shares.withColumn("_level", level).withColumn(
        "target", F.when(F.col("area") > 0, F.coalesce(F.least(F.col("area") * F.col("_level"), limit), limit)).otherwise(0)
        .cast("double")).select(*[c for c in sources.columns], "target")


def place(docs: DataFrame, sources: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id",
          seed: int = SEED, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``docs`` with what the mix takes of each.

    ``sources`` has a row for each source with its ``source_size``, ``schedule`` and
    ``target``.  Adds ``source_size`` and ``target``, ``taken``, the words taken,
    repeats counted, and ``times``, when the document is due, once for each
    time it is taken.  The last document of a source is cut where its target is
    reached.  Documents without words aren't taken.  Rows that are equal are
    taken as often as they are there.
    """
    names = docs.columns
    mixed = docs.withColumns({"_order": F.xxhash64(F.lit(seed), key), "_whole": F.xxhash64(*[F.col(f"`{c}`") for c in names])})
    rows = docs.count()
    buckets = max(64, -(-rows // bucket_rows))
    mixed = mixed.withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    sums = mixed.groupBy(F.col(source).alias("_source"), F.col("_bucket").alias("_number")).agg(F.sum(size).alias("_sum"))
    over_buckets = Window.partitionBy("_source").orderBy("_number").rowsBetween(Window.unboundedPreceding, -1)
    plan = (sums.withColumn("_before", F.coalesce(F.sum("_sum").over(over_buckets), F.lit(0)))
            .join(sources.select(F.col(source).alias("_name"), F.struct("source_size", "schedule", "target").alias("_plan")),
                  F.col("_source").eqNullSafe(F.col("_name"))).drop("_name", "_sum"))
    within = Window.partitionBy(source, "_bucket").orderBy("_order", "_whole").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_before") + F.coalesce(F.col("_within"), F.lit(0))
    have, wanted = F.col("_plan.source_size"), F.round("_plan.target").cast("long")
    # Where the document starts each time that its source is gone through.
    starts = F.filter(F.transform(F.sequence(F.lit(0), F.ceil(F.try_divide(wanted, have))), lambda turn: turn * have + start),
                      lambda at: (at < wanted) & (F.col(size) > 0))
    due = F.coalesce(F.when(have > 0, starts), F.array().cast("array<long>"))
    return (mixed.withColumn("_within", F.sum(size).over(within))
            .join(plan, F.col(source).eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_number")))
            .withColumn("_starts", due)
            .select(*[F.col(f"`{c}`") for c in names], have.alias("source_size"), F.col("_plan.target").alias("target"),
                    F.aggregate("_starts", F.lit(0).cast("long"),
                                lambda total, at: total + F.least(F.col(size), wanted - at)).alias("taken"),
                    F.transform("_starts", lambda at: time_of(F.col("_plan.schedule"), at / wanted)).alias("times")))


def mix(docs: DataFrame, schedules: DataFrame | None = None, text: str = "text", source: str = "source", key: str = "doc_id",
        most: int = MOST) -> DataFrame:
    """The training data in order: ``docs`` with ``time``, and ``words``, how many of its words to take.

    ``schedules`` has ``source`` and its ``schedule``; sources without one give nothing.  By default
    they get ``SCHEDULES`` in turn.  Columns of the added names in ``docs`` are replaced.
    """
    plain = docs.drop("time", "words").select(F.struct(*[c for c in docs.columns if c not in ("time", "words")]).alias("doc"),
                                              F.col(source).alias("source"), F.col(key).alias("doc_id"),
                                              word_count(F.col(text)).alias("size"))
    placed = place(plain, plan(plain, schedules, most))
    each = placed.select("doc", "size", "taken", F.posexplode("times").alias("turn", "time"))
    words = F.least(F.col("size"), F.col("taken") - F.col("turn") * F.col("size"))
    return each.withColumn("words", words).orderBy("time", "doc").select("doc.*", "time", "words")


def plan(sized: DataFrame, schedules: DataFrame | None = None, most: int = MOST) -> DataFrame:
    """Every ``source`` of documents with a ``size``, with its own size, schedule and target."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if schedules is None:
        return targets(in_turn(sources), most)
    given = schedules.select(F.col("source").alias("_named"), F.col("schedule").cast(KNOTS).alias("schedule"))
    nothing = F.from_json(F.lit('[{"time":0,"weight":0},{"time":1,"weight":0}]'), KNOTS)
    return targets(sources.join(given, F.col("source").eqNullSafe(F.col("_named")), "left").drop("_named")
                   .withColumn("schedule", F.coalesce("schedule", nothing)), most)


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of each document, in the order in which they are first due."""
    sized = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    placed = place(sized, plan(sized))
    return placed.orderBy(F.get("times", F.lit(0)).asc_nulls_last(), "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "times")
