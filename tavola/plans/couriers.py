"""Courier (runner) performance: sign-ups, pickup waits, distances, speeds
and success rates.

Measures come from runner_orders typed by the cleaning rules.  The plain jobs
reproduce the legacy delivery report, which joins pizzas to runner rows and so
weights every figure by pizza; the ``_fixed`` jobs count each delivery once
and round means exactly, halves away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.cleaning import (
    cancellation_as_recoded,
    cancellation_or_null,
    is_delivered,
    typed_deliveries,
)
from tavola.functions.dates import minutes_crossed, seven_day_period, sunday_week
from tavola.functions.numbers import (
    exact,
    exact_ratio,
    round_half_up,
    rounded_mean,
    rounded_ratio,
    sql_rounded_mean,
    sql_rounded_ratio,
)
from tavola.operators.relational import dealt, with_grand_total
from tavola.plans.cleaning import FIXED_DELIVERIES_CTE, RECODED_DELIVERIES_CTE
from tavola.sources.tables import read_tables

PERIOD_ANCHOR = dt.date(2021, 1, 1)

# SQL text: minute boundaries crossed between two timestamps.
_SQL_MINUTES = "CAST(date_diff('minute', {a}, {b}) AS INTEGER)"


def _sql_minutes(a: str, b: str) -> str:
    return _SQL_MINUTES.format(a=a, b=b)


def typed(ro: DataFrame) -> DataFrame:
    """runner_orders typed, with the legacy cancellation recoding."""
    return typed_deliveries(ro, cancellation_as_recoded("cancellation"))


def distinct_fixed(ro: DataFrame) -> DataFrame:
    """Distinct typed runner rows; cancellation null exactly when delivered.

    Rows are hash-partitioned by order_id before de-duplication: that single
    shuffle also serves the joins and aggregations on order_id that follow,
    which would otherwise shuffle the de-duplicated rows a second time.
    """
    typed = typed_deliveries(ro, cancellation_or_null("cancellation"))
    return dealt(typed, "order_id", like=ro).distinct()


def delivered_rows(ro: DataFrame) -> DataFrame:
    return distinct_fixed(ro).where(F.col("cancellation").isNull())


def order_times(co: DataFrame) -> DataFrame:
    """order_id → earliest non-null order_time and pizza rows of each order."""
    return dealt(co, "order_id").groupBy("order_id").agg(F.min("order_time").alias("order_time"),
                                                         F.count(F.lit(1)).alias("pizzas"))


# -- sign-ups -------------------------------------------------------------

def weekly_signups(runners: DataFrame) -> DataFrame:
    """Runner sign-ups per Sunday-start week number, years merged."""
    return (runners.groupBy(sunday_week("registration_date").alias("signup_week"))
            .agg(F.count(F.lit(1)).alias("number_of_runner")))


WEEKLY_SIGNUPS_SQL = """
SELECT CAST((dayofyear(registration_date) + dayofweek(date_trunc('year', registration_date)) - 1) // 7 + 1
            AS INTEGER) AS signup_week,
       CAST(COUNT(*) AS BIGINT) AS number_of_runner
FROM runners GROUP BY 1
"""


def weekly_signups_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_signups(*read_tables(spark, root, "runners"))


def weekly_signups_fixed(runners: DataFrame, anchor: dt.date = PERIOD_ANCHOR) -> DataFrame:
    """Runner sign-ups per seven-day period counted from ``anchor``."""
    return (runners.groupBy(seven_day_period("registration_date", anchor).alias("signup_week"))
            .agg(F.count(F.lit(1)).alias("number_of_runner")))


WEEKLY_SIGNUPS_FIXED_SQL = """
SELECT CAST(floor((registration_date - DATE '2021-01-01') / 7) + 1 AS INTEGER) AS signup_week,
       CAST(COUNT(*) AS BIGINT) AS number_of_runner
FROM runners GROUP BY 1
"""


def weekly_signups_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_signups_fixed(*read_tables(spark, root, "runners"))


# -- pickup waits ---------------------------------------------------------

def _pizza_runner_pairs(co: DataFrame, ro: DataFrame) -> DataFrame:
    return co.join(typed(ro), "order_id", "inner")


def pickup_minutes(co: DataFrame, ro: DataFrame) -> DataFrame:
    """The legacy report's mean wait per runner, weighted by pizza, truncated."""
    m = minutes_crossed("order_time", "pickup_time")
    pairs = _pizza_runner_pairs(co, ro).select("runner_id", m.alias("m"))
    return pairs.groupBy("runner_id").agg(
        F.expr("sum(m) div count(m)").cast("int").alias("avg_arrival_time_in_mins"))


PICKUP_MINUTES_SQL = f"""
WITH {RECODED_DELIVERIES_CTE},
p AS (SELECT r.runner_id, {_sql_minutes('c.order_time', 'r.pickup_time')} AS m
      FROM customer_orders c JOIN ro_clean r ON c.order_id = r.order_id)
SELECT runner_id, CAST(trunc(SUM(m) / COUNT(m)) AS INTEGER) AS avg_arrival_time_in_mins
FROM p GROUP BY runner_id
"""


def pickup_minutes_job(spark: SparkSession, root: str) -> DataFrame:
    return pickup_minutes(*read_tables(spark, root, "customer_orders", "runner_orders"))


def pickup_minutes_fixed(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Mean wait per runner, each distinct runner row once, rounded to 2 places."""
    rows = (distinct_fixed(ro).where(F.col("runner_id").isNotNull()
                                     & F.col("pickup_time").isNotNull())
            .join(order_times(co), "order_id", "inner"))
    m = minutes_crossed("order_time", "pickup_time")
    return (rows.select("runner_id", m.alias("m")).where(F.col("m").isNotNull())
            .groupBy("runner_id").agg(rounded_mean("m").alias("avg_arrival_time_in_mins")))


PICKUP_MINUTES_FIXED_SQL = f"""
WITH {FIXED_DELIVERIES_CTE},
o AS (SELECT order_id, MIN(order_time) AS order_time FROM customer_orders GROUP BY order_id),
r AS (SELECT DISTINCT * FROM ro_fixed WHERE runner_id IS NOT NULL AND pickup_time IS NOT NULL),
p AS (SELECT r.runner_id, {_sql_minutes('o.order_time', 'r.pickup_time')} AS m
      FROM r JOIN o ON r.order_id = o.order_id)
SELECT runner_id, {sql_rounded_mean('m')} AS avg_arrival_time_in_mins
FROM p WHERE m IS NOT NULL GROUP BY runner_id
"""


def pickup_minutes_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return pickup_minutes_fixed(*read_tables(spark, root, "customer_orders", "runner_orders"))


def prep_by_size(co: DataFrame, ro: DataFrame) -> DataFrame:
    """The legacy report's table: pizza pairs per wait in minutes (null wait its own group)."""
    m = minutes_crossed("order_time", "pickup_time")
    return (_pizza_runner_pairs(co, ro).groupBy(m.alias("order_timing"))
            .agg(F.count(F.lit(1)).alias("no_pizza")))


PREP_BY_SIZE_SQL = f"""
WITH {RECODED_DELIVERIES_CTE}
SELECT {_sql_minutes('c.order_time', 'r.pickup_time')} AS order_timing, CAST(COUNT(*) AS BIGINT) AS no_pizza
FROM customer_orders c JOIN ro_clean r ON c.order_id = r.order_id GROUP BY 1
"""


def prep_by_size_job(spark: SparkSession, root: str) -> DataFrame:
    return prep_by_size(*read_tables(spark, root, "customer_orders", "runner_orders"))


def prep_by_size_fixed(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Mean wait to the earliest pickup per order size (pizzas in the order)."""
    pickups = (distinct_fixed(ro).where(F.col("pickup_time").isNotNull())
               .groupBy("order_id").agg(F.min("pickup_time").alias("pickup_time")))
    orders = (order_times(co).where(F.col("order_time").isNotNull())
              .join(pickups, "order_id", "inner")
              .select(F.col("pizzas").alias("pizza_count"),
                      minutes_crossed("order_time", "pickup_time").alias("wait")))
    return orders.groupBy("pizza_count").agg(
        F.count(F.lit(1)).alias("order_count"),
        rounded_mean("wait").alias("avg_prep_minutes"))


PREP_BY_SIZE_FIXED_SQL = f"""
WITH {FIXED_DELIVERIES_CTE},
o AS (SELECT order_id, MIN(order_time) AS order_time, COUNT(*) AS pizzas FROM customer_orders GROUP BY order_id),
p AS (SELECT order_id, MIN(pickup_time) AS pickup_time FROM ro_fixed WHERE pickup_time IS NOT NULL
      GROUP BY order_id),
w AS (SELECT o.pizzas, {_sql_minutes('o.order_time', 'p.pickup_time')} AS wait
      FROM o JOIN p ON o.order_id = p.order_id WHERE o.order_time IS NOT NULL)
SELECT CAST(pizzas AS BIGINT) AS pizza_count, CAST(COUNT(*) AS BIGINT) AS order_count,
       {sql_rounded_mean('wait')} AS avg_prep_minutes
FROM w GROUP BY pizzas
"""


def prep_by_size_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return prep_by_size_fixed(*read_tables(spark, root, "customer_orders", "runner_orders"))


# -- distances ------------------------------------------------------------

def customer_distance(co: DataFrame, ro: DataFrame) -> DataFrame:
    """The legacy report's mean distance per customer, weighted by pizza, 2 places."""
    return (_pizza_runner_pairs(co, ro).groupBy("customer_id")
            .agg(rounded_mean("distance").alias("avg_timing"))
            .select("avg_timing", "customer_id"))


CUSTOMER_DISTANCE_SQL = f"""
WITH {RECODED_DELIVERIES_CTE}
SELECT {sql_rounded_mean('r.distance')} AS avg_timing, c.customer_id
FROM customer_orders c JOIN ro_clean r ON c.order_id = r.order_id GROUP BY c.customer_id
"""


def customer_distance_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_distance(*read_tables(spark, root, "customer_orders", "runner_orders"))


def customer_distance_fixed(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Mean distance per customer over delivered orders, each order once."""
    per_order = (delivered_rows(ro).where(F.col("distance").isNotNull())
                 .groupBy("order_id")
                 .agg(exact_ratio(F.sum(exact("distance")), F.count("distance")).alias("km")))
    owners = (dealt(co, "order_id").where(F.col("customer_id").isNotNull())
              .select("customer_id", "order_id").distinct())
    per_customer = owners.join(per_order, "order_id", "inner")
    return per_customer.groupBy("customer_id").agg(
        round_half_up(F.try_divide(F.sum("km"), F.count("km").cast("decimal(20,0)")), 2)
        .alias("avg_distance"))


CUSTOMER_DISTANCE_FIXED_SQL = f"""
WITH {FIXED_DELIVERIES_CTE},
d AS (SELECT DISTINCT * FROM ro_fixed WHERE cancellation IS NULL AND distance IS NOT NULL),
k AS (SELECT order_id, SUM(CAST(distance AS DECIMAL(18,6))) AS s, COUNT(*) AS n FROM d GROUP BY order_id),
o AS (SELECT DISTINCT customer_id, order_id FROM customer_orders WHERE customer_id IS NOT NULL),
j AS (SELECT o.customer_id, CAST(k.s AS DECIMAL(38,12)) * 1000000000000 // k.n AS km12
      FROM o JOIN k ON o.order_id = k.order_id)
SELECT customer_id, {sql_rounded_ratio('SUM(km12)', 'COUNT(*) * 1000000000000', 2)} AS avg_distance
FROM j GROUP BY customer_id
"""


def customer_distance_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_distance_fixed(*read_tables(spark, root, "customer_orders", "runner_orders"))


# -- durations and speeds -------------------------------------------------

def duration_range(ro: DataFrame) -> DataFrame:
    """Longest minus shortest delivery duration, in minutes."""
    return typed(ro).agg((F.max("duration") - F.min("duration")).alias("duration_range"))


DURATION_RANGE_SQL = f"""
WITH {RECODED_DELIVERIES_CTE}
SELECT CAST(MAX(duration) - MIN(duration) AS INTEGER) AS duration_range FROM ro_clean
"""


def duration_range_job(spark: SparkSession, root: str) -> DataFrame:
    return duration_range(*read_tables(spark, root, "runner_orders"))


def speed(ro: DataFrame) -> DataFrame:
    """The legacy report's speed figure distance / (60 × duration), per distinct
    (runner, distance, duration), 3 places."""
    triples = typed(ro).select("runner_id", "distance", "duration").distinct()
    figure = rounded_ratio(exact("distance"), F.col("duration") * 60, 3)
    return triples.select(figure.alias("avg_speed"), "runner_id")


SPEED_SQL = f"""
WITH {RECODED_DELIVERIES_CTE},
t AS (SELECT DISTINCT runner_id, distance, duration FROM ro_clean)
SELECT {sql_rounded_ratio('distance', '60 * duration', 3)} AS avg_speed, runner_id FROM t
"""


def speed_job(spark: SparkSession, root: str) -> DataFrame:
    return speed(*read_tables(spark, root, "runner_orders"))


def speed_fixed(ro: DataFrame) -> DataFrame:
    """Speed of each delivery in km/h, 2 places."""
    rows = delivered_rows(ro).where(F.col("runner_id").isNotNull()
                                    & F.col("distance").isNotNull()
                                    & (F.col("duration") > 0))
    kmh = rounded_ratio(exact("distance") * 60, F.col("duration"), 2)
    return rows.select("runner_id", "order_id", kmh.alias("speed_kmh"))


SPEED_FIXED_SQL = f"""
WITH {FIXED_DELIVERIES_CTE},
d AS (SELECT DISTINCT * FROM ro_fixed WHERE cancellation IS NULL)
SELECT runner_id, order_id, {sql_rounded_ratio('distance * 60', 'duration', 2)} AS speed_kmh
FROM d WHERE runner_id IS NOT NULL AND distance IS NOT NULL AND duration > 0
"""


def speed_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return speed_fixed(*read_tables(spark, root, "runner_orders"))


# -- success rates --------------------------------------------------------

def success_rate(ro: DataFrame) -> DataFrame:
    """The legacy report's 'success percentage': each runner's share of all delivery
    minutes, as text with 12 decimals and a percent sign."""
    per_runner = typed(ro).groupBy("runner_id").agg(
        F.sum(F.col("duration").cast("bigint")).alias("total_duration"))
    grand = per_runner.agg(F.sum("total_duration").alias("_all"))
    share = F.round(F.try_divide((F.col("total_duration") * 100).cast("decimal(20,0)"),
                                 F.col("_all").cast("decimal(20,0)")), 2)
    text = F.concat_ws("", share.cast("decimal(26,12)").cast("string"), F.lit("%"))
    return (with_grand_total(per_runner, grand)
            .select("runner_id", "total_duration", text.alias("successful_delivery_percentage")))


SUCCESS_RATE_SQL = f"""
WITH {RECODED_DELIVERIES_CTE},
r AS (SELECT runner_id, CAST(SUM(duration) AS BIGINT) AS total_duration FROM ro_clean GROUP BY runner_id),
g AS (SELECT SUM(total_duration) AS g FROM r)
SELECT runner_id, total_duration,
  concat_ws('', CAST(CAST({sql_rounded_ratio('total_duration * 100', 'g', 2)} AS DECIMAL(26,12)) AS VARCHAR), '%')
    AS successful_delivery_percentage
FROM r, g
"""


def success_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return success_rate(*read_tables(spark, root, "runner_orders"))


def success_rate_fixed(ro: DataFrame) -> DataFrame:
    """Percentage of each runner's assigned orders that were delivered, 2 places."""
    # Per (runner, order) first, then per runner: two plain aggregation levels
    # rather than two distinct counts, which Spark would plan by tripling rows.
    per_order = (ro.where(F.col("runner_id").isNotNull())
                 .groupBy("runner_id", "order_id")
                 .agg(F.max(is_delivered("cancellation").cast("int")).alias("_delivered")))
    counts = per_order.groupBy("runner_id").agg(F.count(F.lit(1)).alias("assigned"),
                                                F.sum("_delivered").alias("delivered"))
    return counts.select("runner_id",
                         rounded_ratio(F.col("delivered") * 100, F.col("assigned"), 2)
                         .alias("success_pct"))


SUCCESS_RATE_FIXED_SQL = f"""
WITH c AS (
  SELECT runner_id, COUNT(DISTINCT order_id) AS assigned,
    COUNT(DISTINCT CASE WHEN cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null', 'no cancellation made')
                        THEN order_id END) AS delivered
  FROM runner_orders WHERE runner_id IS NOT NULL GROUP BY runner_id)
SELECT runner_id, {sql_rounded_ratio('delivered * 100', 'assigned', 2)} AS success_pct FROM c
"""


def success_rate_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return success_rate_fixed(*read_tables(spark, root, "runner_orders"))


# -- load -------------------------------------------------------------------

def runner_hourly_load(ro: DataFrame) -> DataFrame:
    """Delivered orders and kilometres per runner and hour of pickup, to plan
    courier shifts against the lunch and dinner peaks."""
    rows = delivered_rows(ro).where(F.col("runner_id").isNotNull() & F.col("pickup_time").isNotNull())
    return rows.groupBy("runner_id", F.hour("pickup_time").alias("pickup_hour")).agg(
        F.count_distinct("order_id").alias("deliveries"),
        F.coalesce(F.sum(exact("distance")), F.lit(0)).cast("double").alias("total_km"))


RUNNER_HOURLY_LOAD_SQL = f"""
WITH {FIXED_DELIVERIES_CTE},
d AS (SELECT DISTINCT * FROM ro_fixed WHERE cancellation IS NULL)
SELECT runner_id, CAST(hour(pickup_time) AS INTEGER) AS pickup_hour,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS deliveries,
       CAST(COALESCE(SUM(CAST(distance AS DECIMAL(17,3))), 0) AS DOUBLE) AS total_km
FROM d WHERE runner_id IS NOT NULL AND pickup_time IS NOT NULL GROUP BY 1, 2
"""


def runner_hourly_load_job(spark: SparkSession, root: str) -> DataFrame:
    return runner_hourly_load(*read_tables(spark, root, "runner_orders"))
