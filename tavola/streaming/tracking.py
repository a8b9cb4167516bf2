"""The current state of every order, kept up to date from two streams.

Orders and courier reports arrive on their own, either of them first.  What is known
of an order is made of counts, least times and whether something was ever seen, so that the
rows of any batch can be merged with what was known before, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tavola.functions.cleaning import is_delivered, read_timestamp
from tavola.plans.orders import SQL_DELIVERED, SQL_PICKED_UP
from tavola.sources.tables import stream_table
from tavola.streaming.ranges import RangedTable
from tavola.streaming.sinks import start, stream_folder

# ``delivered`` is null until a courier reports.
KNOWN = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("ordered_at", T.TimestampNTZType()),
    T.StructField("pizzas", T.LongType()),
    T.StructField("delivered", T.BooleanType()),
    T.StructField("picked_up_at", T.TimestampNTZType()),
])


def merged(known: DataFrame) -> DataFrame:
    """One row per order of several that each know a part."""
    return known.groupBy("order_id").agg(
        F.min("ordered_at").alias("ordered_at"), F.sum("pizzas").alias("pizzas"),
        F.bool_or("delivered").alias("delivered"), F.min("picked_up_at").alias("picked_up_at"))


def known_from(orders: DataFrame, reports: DataFrame) -> DataFrame:
    """What each row of either table says of its order."""
    never = F.lit(None)
    out = is_delivered("cancellation")
    return orders.select(
        "order_id", F.col("order_time").alias("ordered_at"), F.lit(1).cast("long").alias("pizzas"),
        never.cast("boolean").alias("delivered"), never.cast("timestamp_ntz").alias("picked_up_at"),
    ).unionAll(reports.select(
        "order_id", never.cast("timestamp_ntz"), F.lit(0).cast("long"), out, F.when(out, read_timestamp("pickup_time"))))


def order_states(known: DataFrame) -> DataFrame:
    status = F.when(F.col("delivered"), "delivered").when(~F.col("delivered"), "cancelled").otherwise("unassigned")
    return known.select("order_id", "ordered_at", "pizzas", status.alias("status"), "picked_up_at")


ORDER_STATES_SQL = f"""
WITH c AS (SELECT order_id, min(order_time) AS ordered_at, count(*) AS pizzas FROM customer_orders GROUP BY 1),
r AS (SELECT order_id, bool_or({SQL_DELIVERED}) AS delivered,
        min(CASE WHEN {SQL_DELIVERED} AND {SQL_PICKED_UP} THEN CAST(pickup_time AS TIMESTAMP) END) AS picked_up_at
      FROM runner_orders GROUP BY 1)
SELECT order_id, ordered_at, CAST(coalesce(pizzas, 0) AS BIGINT) AS pizzas,
  CASE WHEN delivered THEN 'delivered' WHEN NOT delivered THEN 'cancelled' ELSE 'unassigned' END AS status, picked_up_at
FROM c FULL JOIN r USING (order_id)
"""


def track_orders_stream(spark: SparkSession, source: str, table: RangedTable, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep ``table`` up to date from both streams under ``source``.

    Both feed one query, which remembers how far it has read each.
    """
    rows = known_from(*[stream_table(spark, source, name, files_per_batch) for name in ("customer_orders", "runner_orders")])

    def update(batch: DataFrame, batch_id: int) -> None:
        table.update(merged(batch), batch_id, merged)

    return start(rows, checkpoint, available_now, foreach_batch=update)


def order_tracking_job(spark: SparkSession, root: str) -> DataFrame:
    """The state of every order once all files present are read."""
    folder = stream_folder(spark, "order_tracking", root)
    table = RangedTable(spark, f"{folder}/table", KNOWN)
    track_orders_stream(spark, root, table, f"{folder}/checkpoint").awaitTermination()
    return order_states(table.read())
