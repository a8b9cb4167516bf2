"""The streaming jobs and their batch-shaped entry points.

``*_stream`` functions start a ``StreamingQuery`` over a source folder and
return it; the ``*_job(spark, root)`` functions run one over the raw tables
in ``root`` until all present files are processed (``availableNow``) and
return the resulting table.  Running a job again on the same folder resumes
from its checkpoint and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tavola.functions.cleaning import cancellation_or_null, typed_deliveries
from tavola.plans.cleaning import FIXED_DELIVERIES_CTE, clean_orders
from tavola.sources.tables import RAW_SCHEMAS, stream_table
from tavola.streaming.ranges import RangedTable
from tavola.streaming.sinks import start, stream_folder


# -- ingest cleaned orders ----------------------------------------------------

def ingest_orders_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append cleaned customer_orders rows to the Parquet table at ``target``.

    The file sink commits each micro-batch in its own log, so readers of
    ``target`` see every input row exactly once, late rows included.
    """
    rows = clean_orders(stream_table(spark, source, "customer_orders"))
    return start(rows, checkpoint, available_now, path=target)


def orders_stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    folder = stream_folder(spark, "orders_ingest", root)
    ingest_orders_stream(spark, root, f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return spark.read.schema(RAW_SCHEMAS["customer_orders"]).parquet(f"{folder}/table")


# -- upsert deliveries by order ---------------------------------------------

DELIVERY_TABLE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("runner_id", T.LongType()),
    T.StructField("pickup_time", T.TimestampNTZType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("cancellation", T.StringType()),
])
DELIVERY_COLUMNS = DELIVERY_TABLE_SCHEMA.names
# With the batch that brought a row, which decides between versions.
UPSERT_SCHEMA = T.StructType([*DELIVERY_TABLE_SCHEMA.fields, T.StructField("_batch", T.LongType())])


def newest_per_order(rows: DataFrame) -> DataFrame:
    """One row per order: of the latest batch, which has the highest ``_batch``, the greatest, so that replays agree."""
    row = F.struct("_batch", *DELIVERY_COLUMNS[1:])
    return rows.groupBy("order_id").agg(F.max(row).alias("_row")).select("order_id", "_row.*")


def upsert_deliveries_stream(spark: SparkSession, source: str, table: RangedTable, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` holding one cleaned row per order_id seen in the stream."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = typed_deliveries(batch, cancellation_or_null("cancellation")).where(F.col("order_id").isNotNull())
        table.update(newest_per_order(rows.withColumn("_batch", F.lit(batch_id))), batch_id, newest_per_order)

    return start(stream_table(spark, source, "runner_orders"), checkpoint, available_now, foreach_batch=upsert)


def deliveries_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    folder = stream_folder(spark, "deliveries_upsert", root)
    table = RangedTable(spark, f"{folder}/table", UPSERT_SCHEMA)
    upsert_deliveries_stream(spark, root, table, f"{folder}/checkpoint").awaitTermination()
    return table.read().select(*DELIVERY_COLUMNS)


# -- totals that count every key once -------------------------------------------
#
# Two tables each: what was seen, with the batch that brought it first, and the totals.
# A batch adds to the totals only what no earlier one brought.  If it is repeated after a
# failure, each table skips it if it has it, so nothing counts twice, however late it comes.

WINDOW = ["window_start", "window_end"]
SEEN_ORDERS = T.StructType([T.StructField("order_id", T.LongType()), *[T.StructField(c, T.TimestampNTZType()) for c in WINDOW],
                            T.StructField("_batch", T.LongType())])
HOURLY_SCHEMA = T.StructType([*[T.StructField(c, T.TimestampNTZType()) for c in WINDOW],
                              T.StructField("pizzas", T.LongType()), T.StructField("orders", T.LongType())])
DAILY_SCHEMA = T.StructType([T.StructField("pickup_day", T.DateType()), T.StructField("delivered_orders", T.LongType()),
                             T.StructField("total_km", T.DoubleType())])
DAYS_TOGETHER = 366  # totals of so many days are rewritten at once


def first_seen(rows: DataFrame) -> DataFrame:
    """Distinct rows, each with the first ``_batch`` that brought it."""
    return rows.groupBy(*[c for c in rows.columns if c != "_batch"]).agg(F.min("_batch").alias("_batch"))


def hourly_table(spark: SparkSession, folder: str) -> RangedTable:
    return RangedTable(spark, f"{folder}/windows", HOURLY_SCHEMA, DAYS_TOGETHER, "unix_date(to_date(window_start))")


def _hourly_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*WINDOW).agg(F.sum("pizzas").alias("pizzas"), F.sum("orders").alias("orders"))


def hourly_windows_stream(spark: SparkSession, source: str, folder: str, available_now: bool = True) -> StreamingQuery:
    """Keep a table of pizzas and distinct orders per hour of order time; ``hourly_windows`` reads it."""
    seen, windows = RangedTable(spark, f"{folder}/seen", SEEN_ORDERS), hourly_table(spark, folder)
    hour = F.window("order_time", "1 hour")
    rows = (stream_table(spark, source, "customer_orders").where(F.col("order_time").isNotNull())
            .select("order_id", hour.start.alias("window_start"), hour.end.alias("window_end")))

    def count(batch: DataFrame, batch_id: int) -> None:
        seen.update(batch.where("order_id is not null").withColumn("_batch", F.lit(batch_id).cast("long")), batch_id, first_seen)
        new = seen.written(batch_id).where(F.col("_batch") == batch_id)
        news = (batch.select(*WINDOW, F.lit(1).alias("pizzas"), F.lit(0).alias("orders"))
                .unionAll(new.select(*WINDOW, F.lit(0), F.lit(1))))
        windows.update(_hourly_totals(news), batch_id, _hourly_totals)

    return start(rows, f"{folder}/checkpoint", available_now, foreach_batch=count)


def hourly_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The hours with orders so far, one row each."""
    return hourly_table(spark, folder).read()


def orders_hourly_stream_job(spark: SparkSession, root: str) -> DataFrame:
    folder = stream_folder(spark, "orders_hourly", root)
    hourly_windows_stream(spark, root, folder).awaitTermination()
    return hourly_windows(spark, folder)


def daily_table(spark: SparkSession, folder: str) -> RangedTable:
    return RangedTable(spark, f"{folder}/days", DAILY_SCHEMA, DAYS_TOGETHER, "unix_date(pickup_day)")


def _daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("pickup_day").agg(
        F.sum("delivered_orders").alias("delivered_orders"), F.sum("total_km").alias("total_km"))


def daily_deliveries_stream(spark: SparkSession, source: str, folder: str, available_now: bool = True) -> StreamingQuery:
    """Keep a table of delivered orders and kilometres per pickup day; ``daily_deliveries`` reads it.

    A delivered row that is sent again counts once; several rows of an order count as one order a day.
    """
    seen, days = RangedTable(spark, f"{folder}/seen", UPSERT_SCHEMA), daily_table(spark, folder)
    rows = (typed_deliveries(stream_table(spark, source, "runner_orders"), cancellation_or_null("cancellation"))
            .where("cancellation is null and pickup_time is not null and order_id is not null"))

    def count(batch: DataFrame, batch_id: int) -> None:
        seen.update(batch.select(*DELIVERY_COLUMNS, F.lit(batch_id).cast("long").alias("_batch")), batch_id, first_seen)
        is_new = F.col("_batch") == batch_id
        # An order's rows share a range, so all that is known of an order of this batch was rewritten with it.
        news = (seen.written(batch_id).groupBy("order_id", F.to_date("pickup_time").alias("pickup_day"))
                .agg(F.min("_batch").alias("_batch"), F.max("_batch").alias("_last"),
                     F.coalesce(F.sum(F.when(is_new, F.col("distance"))), F.lit(0.0)).alias("total_km"))
                .where(F.col("_last") == batch_id)
                .select("pickup_day", is_new.cast("long").alias("delivered_orders"), "total_km"))
        days.update(_daily_totals(news), batch_id, _daily_totals)

    return start(rows, f"{folder}/checkpoint", available_now, foreach_batch=count)


def daily_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The days with deliveries so far, one row each."""
    return daily_table(spark, folder).read()


def deliveries_daily_stream_job(spark: SparkSession, root: str) -> DataFrame:
    folder = stream_folder(spark, "deliveries_daily", root)
    daily_deliveries_stream(spark, root, folder).awaitTermination()
    return daily_deliveries(spark, folder)


# SQL over the raw tables stating what the finished streams hold.
HOURLY_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, order_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, order_time) + INTERVAL 1 HOUR AS window_end,
       CAST(COUNT(*) AS BIGINT) AS pizzas, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1, 2
"""

DAILY_DELIVERIES_SQL_TEMPLATE = """
WITH {cte},
d AS (SELECT DISTINCT * FROM ro_fixed WHERE cancellation IS NULL AND pickup_time IS NOT NULL)
SELECT CAST(pickup_time AS DATE) AS pickup_day, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS delivered_orders,
       COALESCE(SUM(distance), 0.0) AS total_km
FROM d GROUP BY 1
"""

DAILY_DELIVERIES_SQL = DAILY_DELIVERIES_SQL_TEMPLATE.format(cte=FIXED_DELIVERIES_CTE)
