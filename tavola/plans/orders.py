"""Pizza order metrics over customer_orders, pizza_names and runner_orders.

A pizza row counts as delivered when at least one runner_orders row of its
order says so; extra runner rows (resends, reassignments) never multiply it,
which is why these jobs use semi joins on order_id.  Jobs without
``_fixed`` keep the legacy cancellation reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.cleaning import (
    is_delivered,
    is_uncancelled_as_recoded,
    list_or_null,
    read_timestamp,
)
from tavola.functions.dates import weekday_sunday_first
from tavola.operators.relational import dealt
from tavola.plans.cleaning import CLEAN_ORDERS_CTE
from tavola.sources.tables import read_tables

# Which runner_orders rows count, under each cancellation reading (SQL text).
SQL_UNCANCELLED = ("(cancellation IS NULL OR lower(rtrim(cancellation)) = 'no cancellation made')")
SQL_DELIVERED = ("(cancellation IS NULL OR lower(trim(cancellation)) IN "
                 "('', 'null', 'no cancellation made'))")
SQL_PICKED_UP = ("(regexp_matches(pickup_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') "
                 "AND try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")


def uncancelled_orders(ro: DataFrame) -> DataFrame:
    """Order ids with a runner row that is uncancelled in the legacy reading."""
    return ro.where(is_uncancelled_as_recoded("cancellation")).select("order_id")


def delivered_orders(ro: DataFrame) -> DataFrame:
    """Order ids with a runner row that says the order went out."""
    return ro.where(is_delivered("cancellation")).select("order_id")


def of_delivered_orders(pizzas: DataFrame, ro: DataFrame, like: DataFrame) -> DataFrame:
    """Rows of ``pizzas``, about as many as in ``like``, whose order went out, dealt by order over enough tasks."""
    # Spark would move a semi join below the dealing and so undo it.
    delivered = dealt(delivered_orders(ro), "order_id", like=like).distinct()
    return dealt(pizzas, "order_id", like=like).join(delivered, "order_id")


def clean_lists(co: DataFrame) -> DataFrame:
    return co.withColumns({"exclusions": list_or_null("exclusions"),
                           "extras": list_or_null("extras")})


def item_count(co: DataFrame) -> DataFrame:
    """Number of pizzas ordered."""
    return co.agg(F.count("order_id").alias("no_of_orders"))


ITEM_COUNT_SQL = "SELECT CAST(COUNT(order_id) AS BIGINT) AS no_of_orders FROM customer_orders"


def item_count_job(spark: SparkSession, root: str) -> DataFrame:
    return item_count(*read_tables(spark, root, "customer_orders"))


def unique_customers(co: DataFrame) -> DataFrame:
    """The legacy report's 'unique orders' figure: distinct customers who ordered."""
    return co.agg(F.count_distinct("customer_id").alias("unique_orders"))


UNIQUE_SQL = "SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS unique_orders FROM customer_orders"


def unique_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return unique_customers(*read_tables(spark, root, "customer_orders"))


def unique_orders(co: DataFrame) -> DataFrame:
    """Distinct pizza orders placed."""
    return co.agg(F.count_distinct("order_id").alias("unique_orders"))


UNIQUE_FIXED_SQL = "SELECT CAST(COUNT(DISTINCT order_id) AS BIGINT) AS unique_orders FROM customer_orders"


def unique_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return unique_orders(*read_tables(spark, root, "customer_orders"))


def successful(ro: DataFrame) -> DataFrame:
    """The legacy report's figure: runner rows uncancelled (legacy reading) with a pickup time."""
    ok = is_uncancelled_as_recoded("cancellation") & read_timestamp("pickup_time").isNotNull()
    return ro.agg(F.count_if(ok).alias("successful_orders"))


SUCCESSFUL_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE {SQL_UNCANCELLED} AND {SQL_PICKED_UP}) AS BIGINT) AS successful_orders
FROM runner_orders
"""


def successful_job(spark: SparkSession, root: str) -> DataFrame:
    return successful(*read_tables(spark, root, "runner_orders"))


def successful_by_runner(ro: DataFrame) -> DataFrame:
    """Delivered orders per runner seen in runner_orders, 0 included."""
    delivered_id = F.when(is_delivered("cancellation"), F.col("order_id"))
    return (ro.where(F.col("runner_id").isNotNull()).groupBy("runner_id")
            .agg(F.count_distinct(delivered_id).alias("successful_orders")))


SUCCESSFUL_FIXED_SQL = f"""
SELECT runner_id, CAST(COUNT(DISTINCT CASE WHEN {SQL_DELIVERED} THEN order_id END) AS BIGINT)
       AS successful_orders
FROM runner_orders WHERE runner_id IS NOT NULL GROUP BY runner_id
"""


def successful_by_runner_job(spark: SparkSession, root: str) -> DataFrame:
    return successful_by_runner(*read_tables(spark, root, "runner_orders"))


def _by_type(co: DataFrame, pn: DataFrame, orders: DataFrame) -> DataFrame:
    return (co.join(orders, "order_id", "left_semi")
            .join(pn, "pizza_id", "inner")
            .groupBy("pizza_name").agg(F.count(F.lit(1)).alias("pizza_count_type"))
            .select("pizza_count_type", "pizza_name"))


def delivered_by_type(co: DataFrame, pn: DataFrame, ro: DataFrame) -> DataFrame:
    """Pizzas per name in orders uncancelled in the legacy reading."""
    return _by_type(co, pn, uncancelled_orders(ro))


def delivered_by_type_fixed(co: DataFrame, pn: DataFrame, ro: DataFrame) -> DataFrame:
    """Pizzas per name in delivered orders."""
    return _by_type(co, pn, delivered_orders(ro))


def _by_type_sql(cond: str) -> str:
    return f"""
SELECT CAST(COUNT(*) AS BIGINT) AS pizza_count_type, n.pizza_name
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
WHERE c.order_id IN (SELECT order_id FROM runner_orders WHERE {cond})
GROUP BY n.pizza_name
"""


DELIVERED_BY_TYPE_SQL = _by_type_sql(SQL_UNCANCELLED)
DELIVERED_BY_TYPE_FIXED_SQL = _by_type_sql(SQL_DELIVERED)


def delivered_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return delivered_by_type(*read_tables(spark, root, "customer_orders", "pizza_names", "runner_orders"))


def delivered_by_type_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return delivered_by_type_fixed(*read_tables(spark, root, "customer_orders", "pizza_names",
                                                "runner_orders"))


def by_customer_type(co: DataFrame, pn: DataFrame) -> DataFrame:
    """Pizzas per customer and pizza name, sorted by customer (nulls first)."""
    return (co.join(pn, "pizza_id", "inner")
            .groupBy("customer_id", "pizza_name")
            .agg(F.count(F.lit(1)).alias("pizza_count_type"))
            .orderBy(F.col("customer_id").asc_nulls_first()))


BY_CUSTOMER_TYPE_SQL = """
SELECT c.customer_id, n.pizza_name, CAST(COUNT(*) AS BIGINT) AS pizza_count_type
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
GROUP BY c.customer_id, n.pizza_name ORDER BY c.customer_id NULLS FIRST
"""


def by_customer_type_job(spark: SparkSession, root: str) -> DataFrame:
    return by_customer_type(*read_tables(spark, root, "customer_orders", "pizza_names"))


def max_items(co: DataFrame, pn: DataFrame) -> DataFrame:
    """Largest order in named pizzas, cancelled orders included."""
    sizes = (co.join(pn, "pizza_id", "inner").groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("n")))
    return sizes.agg(F.max("n").alias("max_order_count"))


MAX_ITEMS_SQL = """
SELECT CAST(MAX(n) AS BIGINT) AS max_order_count FROM (
  SELECT c.order_id, COUNT(*) AS n FROM customer_orders c
  JOIN pizza_names p ON c.pizza_id = p.pizza_id GROUP BY c.order_id)
"""


def max_items_job(spark: SparkSession, root: str) -> DataFrame:
    return max_items(*read_tables(spark, root, "customer_orders", "pizza_names"))


def max_items_fixed(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Largest delivered order in pizzas."""
    sizes = of_delivered_orders(co, ro, like=co).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(F.max("n").alias("max_order_count"))


MAX_ITEMS_FIXED_SQL = f"""
SELECT CAST(MAX(n) AS BIGINT) AS max_order_count FROM (
  SELECT order_id, COUNT(*) AS n FROM customer_orders
  WHERE order_id IN (SELECT order_id FROM runner_orders WHERE {SQL_DELIVERED})
  GROUP BY order_id)
"""


def max_items_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return max_items_fixed(*read_tables(spark, root, "customer_orders", "runner_orders"))


def change_counts(co: DataFrame, ro: DataFrame) -> DataFrame:
    """The legacy report's changed/unchanged counts, with their inverted null tests.

    Over pizza × runner-row pairs whose runner row is uncancelled (legacy
    reading) and picked up: 'with change' counts pairs where either list is
    null, 'no change' pairs where both are; no match gives null, not 0.
    """
    kept = ro.where(is_uncancelled_as_recoded("cancellation")
                    & read_timestamp("pickup_time").isNotNull()).select("order_id")
    pairs = clean_lists(co).join(kept, "order_id", "inner")
    exc_null, ext_null = F.col("exclusions").isNull(), F.col("extras").isNull()
    return pairs.groupBy("customer_id").agg(
        F.sum(F.when(exc_null | ext_null, 1)).cast("bigint").alias("orders_with_change"),
        F.sum(F.when(exc_null & ext_null, 1)).cast("bigint").alias("orders_with_no_change"))


CHANGE_COUNTS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT c.customer_id,
  CAST(SUM(CASE WHEN c.exclusions IS NULL OR c.extras IS NULL THEN 1 END) AS BIGINT) AS orders_with_change,
  CAST(SUM(CASE WHEN c.exclusions IS NULL AND c.extras IS NULL THEN 1 END) AS BIGINT) AS orders_with_no_change
FROM co_clean c JOIN (SELECT order_id FROM runner_orders WHERE {SQL_UNCANCELLED} AND {SQL_PICKED_UP}) r
  ON c.order_id = r.order_id
GROUP BY c.customer_id
"""


def change_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return change_counts(*read_tables(spark, root, "customer_orders", "runner_orders"))


def change_counts_fixed(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Delivered pizzas per customer with at least one change, and with none."""
    rows = clean_lists(co).join(delivered_orders(ro), "order_id", "left_semi")
    changed = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    return rows.groupBy("customer_id").agg(
        F.count_if(changed).alias("orders_with_change"),
        F.count_if(~changed).alias("orders_with_no_change"))


CHANGE_COUNTS_FIXED_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT customer_id,
  CAST(count(*) FILTER (WHERE exclusions IS NOT NULL OR extras IS NOT NULL) AS BIGINT) AS orders_with_change,
  CAST(count(*) FILTER (WHERE exclusions IS NULL AND extras IS NULL) AS BIGINT) AS orders_with_no_change
FROM co_clean WHERE order_id IN (SELECT order_id FROM runner_orders WHERE {SQL_DELIVERED})
GROUP BY customer_id
"""


def change_counts_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return change_counts_fixed(*read_tables(spark, root, "customer_orders", "runner_orders"))


def _both_changes(co: DataFrame, orders: DataFrame, zero_when_empty: bool) -> DataFrame:
    rows = clean_lists(co).join(orders, "order_id", "left_semi")
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    total = F.count_if(both) if zero_when_empty else F.sum(F.when(both, 1).otherwise(0))
    return rows.agg(total.cast("bigint").alias("pizza_with_changes"))


def both_changes(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Pizzas with both lists in orders uncancelled in the legacy reading."""
    return _both_changes(co, uncancelled_orders(ro), zero_when_empty=False)


def both_changes_fixed(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Delivered pizzas with both exclusions and extras."""
    return _both_changes(co, delivered_orders(ro), zero_when_empty=True)


BOTH_CHANGES_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT CAST(SUM(CASE WHEN exclusions IS NOT NULL AND extras IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT)
       AS pizza_with_changes
FROM co_clean WHERE order_id IN (SELECT order_id FROM runner_orders WHERE {SQL_UNCANCELLED})
"""

BOTH_CHANGES_FIXED_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT CAST(count(*) FILTER (WHERE exclusions IS NOT NULL AND extras IS NOT NULL) AS BIGINT)
       AS pizza_with_changes
FROM co_clean WHERE order_id IN (SELECT order_id FROM runner_orders WHERE {SQL_DELIVERED})
"""


def both_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return both_changes(*read_tables(spark, root, "customer_orders", "runner_orders"))


def both_changes_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return both_changes_fixed(*read_tables(spark, root, "customer_orders", "runner_orders"))


def by_hour(co: DataFrame) -> DataFrame:
    """Pizza volume per hour of the day, sorted by hour (null first)."""
    return (co.groupBy(F.hour("order_time").alias("hr_of_day"))
            .agg(F.count(F.lit(1)).alias("total_volume"))
            .select("total_volume", "hr_of_day")
            .orderBy(F.col("hr_of_day").asc_nulls_first()))


BY_HOUR_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_volume, CAST(hour(order_time) AS INTEGER) AS hr_of_day
FROM customer_orders GROUP BY 2 ORDER BY 2 NULLS FIRST
"""


def by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return by_hour(*read_tables(spark, root, "customer_orders"))


def by_weekday(co: DataFrame) -> DataFrame:
    """Pizza volume per weekday, Sunday 1, sorted by day (null first)."""
    return (co.groupBy(weekday_sunday_first("order_time").alias("day_of_week"))
            .agg(F.count(F.lit(1)).alias("total_volume"))
            .select("total_volume", "day_of_week")
            .orderBy(F.col("day_of_week").asc_nulls_first()))


BY_WEEKDAY_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_volume, CAST(dayofweek(order_time) + 1 AS INTEGER) AS day_of_week
FROM customer_orders GROUP BY 2 ORDER BY 2 NULLS FIRST
"""


def by_weekday_job(spark: SparkSession, root: str) -> DataFrame:
    return by_weekday(*read_tables(spark, root, "customer_orders"))
