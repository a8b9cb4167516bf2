"""How the business develops: dishes by month, cancelled revenue, runners' speed, and the busiest moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions.cleaning import folded, is_delivered
from tavola.functions.dates import EPOCH, seconds_between
from tavola.operators.relational import dealt
from tavola.plans.cleaning import FIXED_DELIVERIES_CTE
from tavola.plans.couriers import PERIOD_ANCHOR, delivered_rows, order_times
from tavola.plans.loyalty import matched_sales
from tavola.plans.orders import SQL_DELIVERED
from tavola.plans.pricing import PRICES, SQL_PRICE, price_of
from tavola.sources.tables import read_table, read_tables


# -- dishes by month ------------------------------------------------------------

def menu_performance(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Per month and dish: portions, revenue, its share and rank in the month, and the revenue a year before.

    Dishes go by their name in lower case without trailing spaces.  The windows see one row per month and dish.
    """
    month = F.trunc("order_date", "month")
    sold = (matched_sales(sales, menu).where("order_date is not null and product_name is not null")
            .groupBy(month.alias("sales_month"), folded("product_name").alias("dish"))
            .agg(F.count("*").alias("portions"), F.sum(F.coalesce("price", F.lit(0))).alias("revenue")))
    in_month = Window.partitionBy("sales_month").orderBy(F.desc("revenue"))
    whole_month = in_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    number = F.year("sales_month") * 12 + F.month("sales_month")
    year_before = Window.partitionBy("dish").orderBy(number).rangeBetween(-12, -12)
    return sold.select(
        "sales_month", "dish", "portions", "revenue",
        F.try_divide(100.0 * F.col("revenue"), F.sum("revenue").over(whole_month)).alias("revenue_share_pct"),
        F.rank().over(in_month).alias("revenue_rank"),
        F.sum("revenue").over(year_before).alias("revenue_year_ago"))


MENU_PERFORMANCE_SQL = """
WITH s AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, lower(rtrim(product_name)) AS dish,
             count(*) AS portions, CAST(sum(coalesce(price, 0)) AS BIGINT) AS revenue
           FROM diner_sales JOIN diner_menu USING (product_id) WHERE order_date IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2),
t AS (SELECT sales_month, sum(revenue) AS total FROM s GROUP BY 1)
SELECT s.sales_month, s.dish, s.portions, s.revenue, 100.0::DOUBLE * s.revenue / nullif(total, 0) AS revenue_share_pct,
  CAST((SELECT count(*) FROM s o WHERE o.sales_month = s.sales_month AND o.revenue > s.revenue) + 1 AS INTEGER) AS revenue_rank,
  b.revenue AS revenue_year_ago
FROM s JOIN t USING (sales_month) LEFT JOIN s b ON b.dish = s.dish AND b.sales_month = s.sales_month - INTERVAL 1 YEAR
"""


def menu_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return menu_performance(*read_tables(spark, root, "diner_sales", "diner_menu"))


# -- cancelled orders -------------------------------------------------------------

def cancellation_losses(co: DataFrame, pn: DataFrame, ro: DataFrame, prices: dict[str, int] = PRICES) -> DataFrame:
    """Per order month and who cancelled: cancelled orders, their pizzas and lost revenue, and their share of orders.

    An order is cancelled when a runner had it and none delivered it.  If both sides cancelled, the restaurant did.
    Both tables are first reduced to a row per order.
    """
    reason = F.lower(F.trim("cancellation"))
    handed = dealt(ro, "order_id").groupBy("order_id").agg(
        F.bool_or(is_delivered("cancellation")).alias("out"), F.bool_or(reason.startswith("restaurant")).alias("restaurant"),
        F.bool_or(reason.startswith("customer")).alias("customer"))
    ordered = dealt(co.join(pn, "pizza_id", "left"), "order_id", like=co).groupBy("order_id").agg(
        F.min("order_time").alias("placed"), F.count("*").alias("pizzas"), F.sum(price_of("pizza_name", prices)).alias("price"))
    by = (F.when(F.col("out"), None).when(F.col("restaurant"), "restaurant").when(F.col("customer"), "customer").otherwise("other"))
    nothing = F.lit(0)
    months = (handed.join(ordered, "order_id", "left")
              .groupBy(F.trunc("placed", "month").alias("order_month"), by.alias("cancelled_by"))
              .agg(F.count("*").alias("orders"), F.coalesce(F.sum("pizzas"), nothing).alias("pizzas"),
                   F.coalesce(F.sum("price"), nothing).alias("lost_revenue")))
    whole_month = (Window.partitionBy("order_month").orderBy("cancelled_by")
                   .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = 100.0 * F.col("orders") / F.sum("orders").over(whole_month)
    return months.withColumn("cancelled_pct", share).where("cancelled_by is not null")


CANCELLATION_LOSSES_SQL = f"""
WITH r AS (SELECT order_id, bool_or({SQL_DELIVERED}) AS delivered,
             CASE WHEN bool_or(lower(trim(cancellation)) LIKE 'restaurant%') THEN 'restaurant'
                  WHEN bool_or(lower(trim(cancellation)) LIKE 'customer%') THEN 'customer' ELSE 'other' END AS cancelled_by
           FROM runner_orders GROUP BY 1),
c AS (SELECT order_id, CAST(date_trunc('month', min(order_time)) AS DATE) AS order_month, count(*) AS pizzas, sum({SQL_PRICE}) AS price
      FROM customer_orders LEFT JOIN pizza_names USING (pizza_id) GROUP BY 1),
o AS (SELECT * FROM r LEFT JOIN c USING (order_id)),
t AS (SELECT order_month, count(*) AS n FROM o GROUP BY 1)
SELECT o.order_month, cancelled_by, count(*) AS orders, CAST(coalesce(sum(pizzas), 0) AS BIGINT) AS pizzas,
  CAST(coalesce(sum(price), 0) AS BIGINT) AS lost_revenue, 100.0::DOUBLE * count(*) / any_value(n) AS cancelled_pct
FROM o JOIN t ON o.order_month IS NOT DISTINCT FROM t.order_month WHERE NOT delivered GROUP BY 1, 2
"""


def cancellation_losses_job(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_losses(*read_tables(spark, root, "customer_orders", "pizza_names", "runner_orders"))


# -- runners' speed ---------------------------------------------------------------

YEAR_SECONDS = 365 * 86400


def speed_trend(ro: DataFrame) -> DataFrame:
    """Per runner: deliveries, mean speed, and by how much it rises in a year along the least-squares line.

    The trend is null where all pickups were at the same moment.
    """
    kmh = F.col("distance") * 60 / F.col("duration")
    # Seconds since a day near the data keep the sums of squares precise.
    at = seconds_between(F.lit(PERIOD_ANCHOR).cast("timestamp_ntz"), "pickup_time")
    driven = (delivered_rows(ro).where("runner_id is not null and pickup_time is not null and distance is not null and duration > 0")
              .select("runner_id", kmh.alias("kmh"), at.cast("double").alias("at")))
    return driven.groupBy("runner_id").agg(
        F.count("*").alias("deliveries"), F.avg("kmh").alias("mean_speed_kmh"),
        F.when(F.min("at") < F.max("at"), F.regr_slope("kmh", "at") * YEAR_SECONDS).alias("kmh_per_year"))


SPEED_TREND_SQL = f"""
WITH {FIXED_DELIVERIES_CTE},
d AS (SELECT runner_id, distance * 60 / duration AS v, epoch(pickup_time) - epoch(TIMESTAMP '2021-01-01') AS t
      FROM (SELECT DISTINCT * FROM ro_fixed) WHERE cancellation IS NULL AND runner_id IS NOT NULL AND pickup_time IS NOT NULL
        AND distance IS NOT NULL AND duration > 0),
m AS (SELECT runner_id, count(*) AS n, avg(v) AS mv, avg(t) AS mt FROM d GROUP BY 1)
SELECT runner_id, any_value(n) AS deliveries, any_value(mv) AS mean_speed_kmh,
  CASE WHEN min(t) < max(t) THEN sum((v - mv) * (t - mt)) / sum((t - mt) * (t - mt)) * 31536000 END AS kmh_per_year
FROM d JOIN m USING (runner_id) GROUP BY 1
"""


def speed_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return speed_trend(read_table(spark, root, "runner_orders"))


# -- the busiest moments ------------------------------------------------------------

BLOCK_HOURS = 720


def peak_load(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Per hour, the most orders that waited for pickup and the most on the road at one moment.

    Every order adds one where its span starts and takes one away where it ends; the running total of these
    changes is the load.  It is carried over in three steps, by blocks of 30 days, by hours and within the hour, so that no
    task sees all changes.
    """
    back = F.col("pickup_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("duration"))
    orders = (delivered_rows(ro).groupBy("order_id").agg(F.min("pickup_time").alias("picked_up"), F.max(back).alias("back"))
              .join(order_times(co), "order_id", "left"))

    def span(start: str, end: str, waiting: int, on_road: int) -> F.Column:
        ends = [F.struct(F.col(at).alias("moment"), F.lit(sign * waiting).alias("waiting"), F.lit(sign * on_road).alias("on_road"))
                for at, sign in ((start, 1), (end, -1))]
        return F.when(F.col(start) < F.col(end), F.array(*ends))

    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    spans = F.flatten(F.array_compact(F.array(span("order_time", "picked_up", 1, 0), span("picked_up", "back", 0, 1))))
    totals = [F.sum("waiting").alias("waiting"), F.sum("on_road").alias("on_road")]
    changes = (orders.select(F.inline(spans)).groupBy("moment").agg(*totals)
               .withColumn("hour", F.floor(seconds_between(epoch, "moment") / 3600)).checkpoint())

    # The start of every hour is a moment too, so that hours without a change have their load.
    bounds = changes.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first is not null")
    starts = bounds.select(F.explode(F.sequence("first", "last")).alias("hour")).select(
        (epoch + F.make_dt_interval(F.lit(0), F.col("hour").cast("int"))).alias("moment"),
        F.lit(0).alias("waiting"), F.lit(0).alias("on_road"), "hour")
    moments = changes.unionByName(starts)
    hours = moments.groupBy("hour").agg(*totals).withColumn("block", F.floor(F.col("hour") / BLOCK_HOURS))
    later = F.explode(F.sequence(F.col("block"), F.floor(F.col("last") / BLOCK_HOURS))).alias("later")
    carried = (hours.groupBy("block").agg(*totals).crossJoin(F.broadcast(bounds)).select("block", "waiting", "on_road", later)
               .where("later > block").groupBy(F.col("later").alias("block"))
               .agg(F.sum("waiting").alias("block_waiting"), F.sum("on_road").alias("block_on_road")))
    earlier = Window.partitionBy("block").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("hour").orderBy("moment")
    nothing = F.lit(0)
    before = hours.join(carried, "block", "left").select("hour", *[
        (F.coalesce(f"block_{kind}", nothing) + F.coalesce(F.sum(kind).over(earlier), nothing)).alias(f"{kind}_before")
        for kind in ("waiting", "on_road")])
    load = moments.join(before, "hour").select("hour", *[
        (F.col(f"{kind}_before") + F.sum(kind).over(so_far)).alias(kind) for kind in ("waiting", "on_road")])
    return (load.groupBy("hour").agg(F.max("waiting").alias("peak_waiting"), F.max("on_road").alias("peak_on_road"))
            .where("peak_waiting > 0 or peak_on_road > 0")
            .select((epoch + F.make_dt_interval(F.lit(0), F.col("hour").cast("int"))).alias("hour_start"), "peak_waiting", "peak_on_road"))


PEAK_LOAD_SQL = f"""
WITH {FIXED_DELIVERIES_CTE},
r AS (SELECT order_id, min(pickup_time) AS p, max(pickup_time + to_minutes(duration)) AS b FROM ro_fixed WHERE cancellation IS NULL GROUP BY 1),
o AS (SELECT order_id, min(order_time) AS t FROM customer_orders GROUP BY 1),
s AS (SELECT t AS a, p AS z, 1 AS w, 0 AS d FROM r JOIN o USING (order_id) WHERE t < p UNION ALL SELECT p, b, 0, 1 FROM r WHERE p < b),
e AS (SELECT a AS m, w, d FROM s UNION ALL SELECT z, -w, -d FROM s
      UNION ALL SELECT unnest(generate_series(date_trunc('hour', min(a)), max(z), INTERVAL 1 HOUR)), 0, 0 FROM s),
l AS (SELECT m, sum(w) OVER (ORDER BY m) AS w, sum(d) OVER (ORDER BY m) AS d FROM e)
SELECT CAST(date_trunc('hour', m) AS TIMESTAMP) AS hour_start, CAST(max(w) AS BIGINT) AS peak_waiting, CAST(max(d) AS BIGINT) AS peak_on_road
FROM l GROUP BY 1 HAVING max(w) > 0 OR max(d) > 0
"""


def peak_load_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_load(*read_tables(spark, root, "customer_orders", "runner_orders"))
