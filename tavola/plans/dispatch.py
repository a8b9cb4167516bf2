"""Who was given an order, who delivered it, and what runners are paid for it.

The dispatcher's log names every runner an order was given to.  Its rows come in any
order and some are resent, so both jobs go by the time of assignment and count
equal rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions.cleaning import distance_km, is_delivered, read_timestamp
from tavola.functions.dates import seconds_between
from tavola.functions.numbers import exact
from tavola.plans.cleaning import FIXED_DELIVERIES_CTE
from tavola.plans.orders import SQL_DELIVERED, delivered_orders
from tavola.plans.pricing import FEE_PER_KM
from tavola.sources.tables import read_tables


def known_assignments(assignments: DataFrame) -> DataFrame:
    """Assignments with a runner and a time."""
    return assignments.where(F.col("runner_id").isNotNull() & F.col("assigned_at").isNotNull())


def reassignments(assignments: DataFrame, ro: DataFrame) -> DataFrame:
    """One row for each time an order passed from one runner to another.

    An order's assignments are put in order of time, then runner; one that names the same runner as
    the one before it changes nothing and is passed over.  ``delivered_by`` is the last
    runner of an order that was delivered.
    """
    in_order = Window.partitionBy("order_id").orderBy("assigned_at", "runner_id")
    changes = (known_assignments(assignments)
               .withColumn("_before", F.lag("runner_id").over(in_order))
               .where(F.col("_before").isNull() | (F.col("_before") != F.col("runner_id"))))
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    handovers = changes.select(
        "order_id", (F.row_number().over(in_order) - 1).alias("handover"), F.col("_before").alias("from_runner_id"),
        F.col("runner_id").alias("to_runner_id"), "assigned_at",
        (seconds_between(F.lag("assigned_at").over(in_order), F.col("assigned_at")) / 60).alias("minutes_between"),
        F.last("runner_id").over(whole).alias("_last")).where("handover > 0")
    delivered = delivered_orders(ro).distinct().withColumn("_delivered", F.lit(True))
    return handovers.join(delivered, "order_id", "left").select(
        *handovers.columns[:-1], F.when(F.col("_delivered"), F.col("_last")).alias("delivered_by"))


REASSIGNMENTS_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM runner_assignments WHERE runner_id IS NOT NULL AND assigned_at IS NOT NULL),
b AS (SELECT *, lag(runner_id) OVER (PARTITION BY order_id ORDER BY assigned_at, runner_id) AS before FROM a),
c AS (SELECT * FROM b WHERE before IS DISTINCT FROM runner_id),
d AS (SELECT order_id, CAST(row_number() OVER w - 1 AS INTEGER) AS handover, before AS from_runner_id,
        runner_id AS to_runner_id, assigned_at,
        date_diff('second', lag(assigned_at) OVER w, assigned_at) / 60 AS minutes_between,
        first(runner_id) OVER (PARTITION BY order_id ORDER BY assigned_at DESC, runner_id DESC) AS last_one
      FROM c WINDOW w AS (PARTITION BY order_id ORDER BY assigned_at, runner_id))
SELECT order_id, handover, from_runner_id, to_runner_id, assigned_at, minutes_between,
  CASE WHEN order_id IN (SELECT order_id FROM runner_orders WHERE {SQL_DELIVERED}) THEN last_one END AS delivered_by
FROM d WHERE handover > 0
"""


def reassignment_report_job(spark: SparkSession, root: str) -> DataFrame:
    return reassignments(*read_tables(spark, root, "runner_assignments", "runner_orders"))


def monthly_pay(ro: DataFrame, assignments: DataFrame, fee_per_km: str = FEE_PER_KM) -> DataFrame:
    """Kilometres and pay of each runner by month of pickup.

    Every delivered order is paid once, by the longest distance reported for it, to the
    runner it was last assigned to.  An order without assignments or a readable
    pickup time is paid under a null runner or month, so that nothing is left out.
    """
    orders = (ro.where(is_delivered("cancellation")).groupBy("order_id")
              .agg(F.max(exact(distance_km("distance"))).alias("km"), F.min(read_timestamp("pickup_time")).alias("picked_up")))
    last = (known_assignments(assignments).groupBy("order_id")
            .agg(F.max(F.struct("assigned_at", "runner_id"))["runner_id"].alias("runner_id")))
    month = F.trunc(F.col("picked_up").cast("date"), "month")
    paid = (orders.join(last, "order_id", "left").groupBy("runner_id", month.alias("pay_month"))
            .agg(F.count("*").alias("orders"), F.coalesce(F.sum("km"), F.lit(0)).alias("km")))
    return paid.select("runner_id", "pay_month", "orders", F.col("km").cast("double").alias("total_km"),
                       (F.lit(fee_per_km).cast("decimal(4,2)") * F.col("km")).cast("double").alias("pay"))


MONTHLY_PAY_SQL = f"""
WITH {FIXED_DELIVERIES_CTE},
o AS (SELECT order_id, max(distance) AS km, min(pickup_time) AS t FROM ro_fixed WHERE cancellation IS NULL GROUP BY 1),
a AS (SELECT order_id, runner_id FROM runner_assignments WHERE runner_id IS NOT NULL AND assigned_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY assigned_at DESC, runner_id DESC) = 1)
SELECT runner_id, CAST(date_trunc('month', t) AS DATE) AS pay_month, CAST(count(*) AS BIGINT) AS orders,
  coalesce(sum(km), 0.0) AS total_km, 0.3 * coalesce(sum(km), 0.0) AS pay
FROM o LEFT JOIN a USING (order_id) GROUP BY 1, 2
"""


def monthly_pay_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_pay(*read_tables(spark, root, "runner_orders", "runner_assignments"))
