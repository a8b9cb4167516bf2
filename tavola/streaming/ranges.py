"""A table that streams update, batch by batch, without ever losing a row.

Its rows lie in ranges of order ids, or of another number that a row has.  A batch rewrites the ranges it touches into a
folder of its own, and then stores which folder holds each range's rows now.  Only
this last step makes the new rows count, so that a job stopped before it leaves the
table as it was.  A batch repeated after it changes nothing.  Ids rise with arrival, so most batches touch few ranges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.streaming.sinks import read_if_exists

RANGE_WIDTH = 1_000_000
PLACES = T.StructType([T.StructField("id_range", T.LongType()), T.StructField("written_by", T.LongType()),
                       T.StructField("batch", T.LongType())])


class RangedTable:
    """Rows in ``folder``, in ranges of ``width`` of the SQL expression ``number``, which is never null."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, width: int = RANGE_WIDTH,
                 number: str = "order_id") -> None:
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.width, self.number = width, number

    def places(self) -> tuple[int, dict[int, int]]:
        """The last batch, -1 if there is none yet, and for each range the batch that wrote it; one entry per range."""
        known = read_if_exists(self.spark, f"{self.folder}/places", PLACES)
        last = None if known is None else known.agg(F.max("batch")).first()[0]
        if last is None:
            return -1, {}
        now = known.where((F.col("batch") == last) & F.col("id_range").isNotNull())
        return last, {r["id_range"]: r["written_by"] for r in now.collect()}

    def _rows(self, places: dict[int, int]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.schema)
        by_batch: dict[int, list[int]] = {}
        for id_range, batch in places.items():
            by_batch.setdefault(batch, []).append(id_range)
        wanted = F.lit(False)
        for batch, ranges in by_batch.items():
            wanted = wanted | ((F.col("batch") == batch) & F.col("id_range").isin(ranges))
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType()), T.StructField("id_range", T.LongType())])
        return self.spark.read.schema(schema).parquet(f"{self.folder}/rows").where(wanted).select(*self.schema.names)

    def read(self) -> DataFrame:
        return self._rows(self.places()[1])

    def written(self, batch: int) -> DataFrame:
        """All rows of the ranges that ``batch``, the last one, has rewritten."""
        return self._rows({r: by for r, by in self.places()[1].items() if by == batch})

    def update(self, news: DataFrame, batch: int, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Bring in the rows of a batch, unless that was done before; ``merge`` makes one row per key of old and new ones."""
        last, places = self.places()
        if batch <= last:
            return
        id_range: Column = F.floor(F.expr(self.number) / self.width).cast("long")
        touched = [r[0] for r in news.select(id_range.alias("id_range")).distinct().collect()]
        old = self._rows({r: places[r] for r in touched if r in places})
        rows = merge(old.unionByName(news)).select(*self.schema.names).withColumn("id_range", id_range)
        if touched:
            (rows.hint("rebalance", "id_range").write.mode("overwrite").partitionBy("id_range")
             .parquet(f"{self.folder}/rows/batch={batch}"))
        self._switch(places | dict.fromkeys(touched, batch), batch)

    def _switch(self, places: dict[int, int], batch: int) -> None:
        now = list(places.items()) or [(None, None)]
        (self.spark.createDataFrame(now, "id_range long, written_by long").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.folder}/places/batch={batch}"))
