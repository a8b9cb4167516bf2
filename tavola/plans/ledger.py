"""The delivery service's daily statement, and a check of the tables it rests on.

Both store what they find: the statement as a table whose days are replaced by later
runs, broken rows in a quarantine table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.cleaning import is_delivered, list_or_null, read_int
from tavola.functions.lists import raw_tokens
from tavola.functions.numbers import exact
from tavola.plans.cleaning import FIXED_DELIVERIES_CTE
from tavola.plans.couriers import delivered_rows
from tavola.plans.orders import SQL_DELIVERED
from tavola.plans.pricing import FEE_PER_KM, PRICES, SQL_PRICE, price_of
from tavola.sources.store import publish_version, shared_root, write_table
from tavola.sources.tables import read_tables

STATEMENT_TABLE = "delivery_daily_statement"
QUARANTINE_TABLE = "broken_references"


# -- daily statement ------------------------------------------------------------

def daily_statement(co: DataFrame, pn: DataFrame, ro: DataFrame, prices: dict[str, int] = PRICES,
                    fee_per_km: str = FEE_PER_KM) -> DataFrame:
    """Per day on which orders were placed: orders, deliveries, cancellations, revenue, runner pay and the rest.

    Orders that are in only one of the two tables count as well; without an order time they fall on
    a null day.  Each table is first reduced to a row per order.
    """
    ordered = (co.join(pn, "pizza_id", "left").groupBy("order_id")
               .agg(F.min("order_time").alias("placed"), F.sum(price_of("pizza_name", prices)).alias("price")))
    handed = ro.groupBy("order_id").agg(F.bool_or(is_delivered("cancellation")).alias("out"))
    driven = delivered_rows(ro).groupBy("order_id").agg(F.sum(exact("distance")).alias("km"))
    orders = ordered.join(handed.join(driven, "order_id", "left"), "order_id", "full")
    nothing, fee = F.lit(0), F.lit(fee_per_km).cast("decimal(4,2)")
    days = orders.groupBy(F.to_date("placed").alias("order_day")).agg(
        F.count("*").alias("orders"), F.count_if("out").alias("delivered"), F.count_if(~F.col("out")).alias("cancelled"),
        F.coalesce(F.sum(F.when(F.col("out"), F.col("price"))), nothing).alias("revenue"),
        F.coalesce(F.sum("km"), nothing).alias("km"))
    cost = fee * F.col("km")
    return days.select("order_day", "orders", "delivered", "cancelled", "revenue", cost.cast("double").alias("runner_cost"),
                       (F.col("revenue").cast("decimal(20,0)") - cost).cast("double").alias("left_after_deliveries"))


DAILY_STATEMENT_SQL = f"""
WITH {FIXED_DELIVERIES_CTE},
c AS (SELECT order_id, min(order_time) AS t, sum({SQL_PRICE}) AS price FROM customer_orders LEFT JOIN pizza_names USING (pizza_id) GROUP BY 1),
r AS (SELECT order_id, bool_or({SQL_DELIVERED}) AS delivered FROM runner_orders GROUP BY 1),
k AS (SELECT order_id, sum(CAST(distance AS DECIMAL(17,3))) AS km FROM (SELECT DISTINCT * FROM ro_fixed) WHERE cancellation IS NULL GROUP BY 1),
o AS (SELECT * FROM c FULL JOIN r USING (order_id) LEFT JOIN k USING (order_id))
SELECT CAST(t AS DATE) AS order_day, CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (delivered) AS BIGINT) AS delivered,
  CAST(count(*) FILTER (NOT delivered) AS BIGINT) AS cancelled, CAST(coalesce(sum(price) FILTER (delivered), 0) AS BIGINT) AS revenue,
  0.3 * coalesce(sum(km), 0)::DOUBLE AS runner_cost,
  coalesce(sum(price) FILTER (delivered), 0)::DOUBLE - 0.3 * coalesce(sum(km), 0)::DOUBLE AS left_after_deliveries
FROM o GROUP BY 1
"""


def publish_days(spark: SparkSession, days: DataFrame, table: str, day: str) -> DataFrame:
    """Replace the days in ``days`` in a stored table, and keep its other days; returns ``days`` as stored.

    The table is written anew and switched, which is right for tables with few rows a day.
    """
    days = days.checkpoint()
    whole = days
    if spark.catalog.tableExists(table):
        stored = spark.table(table)
        new = days.select(F.col(day).alias("_day")).distinct()
        whole = days.unionByName(stored.join(new, stored[day].eqNullSafe(new["_day"]), "left_anti"))
    publish_version(spark, whole, table)
    return days


def daily_statement_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the statement; days of earlier runs stay unless this one has them."""
    statement = daily_statement(*read_tables(spark, root, "customer_orders", "pizza_names", "runner_orders"))
    return publish_days(spark, statement, STATEMENT_TABLE, "order_day")


# -- references -----------------------------------------------------------------

# Referring table and column, the table and key it refers to, and whether the column is a list.
REFERENCES = [
    ("diner_sales", "product_id", "diner_menu", "product_id", False),
    ("customer_orders", "pizza_id", "pizza_names", "pizza_id", False),
    ("pizza_recipes", "pizza_id", "pizza_names", "pizza_id", False),
    ("runner_orders", "order_id", "customer_orders", "order_id", False),
    ("runner_orders", "runner_id", "runners", "runner_id", False),
    ("customer_orders", "exclusions", "pizza_toppings", "topping_id", True),
    ("customer_orders", "extras", "pizza_toppings", "topping_id", True),
    ("pizza_recipes", "toppings", "pizza_toppings", "topping_id", True),
]


def broken_rows(rows: DataFrame, column: str, keys: DataFrame, key: str, is_list: bool) -> DataFrame:
    """Rows whose value, or a token of their list, is not among the keys; missing values and empty lists are fine.

    Distinct values are looked up, not rows, so a frequent value costs one look.  The broken ones are stored
    first: of stored values Spark knows whether they are few, and then it leaves the rows where they are.
    """
    known = keys.select(F.col(key).cast("bigint").alias("_key")).where("_key is not null").distinct()
    value = list_or_null(column) if is_list else F.col(column)
    values = rows.select(value.alias("_value")).where("_value is not null").distinct()
    if is_list:
        # A token that is no whole number gives null, which is found nowhere.
        tokens = values.select("_value", F.explode(raw_tokens("_value")).alias("token")).select("_value", read_int("token").alias("_key"))
    else:
        tokens = values.withColumn("_key", F.col("_value"))
    path = f"{shared_root(rows.sparkSession)}/broken-values-{uuid.uuid4().hex}"
    write_table(tokens.join(known, "_key", "left_anti").select("_value").distinct(), path)
    broken = rows.sparkSession.read.parquet(path)
    return rows.join(broken, value == F.col("_value"), "left_semi")


def reference_check(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows checked and broken for every reference; broken rows are stored in the quarantine table.

    There each stands once for every reference it breaks, as JSON, with the reference's table and column.
    """
    def named(table: str, column: str) -> list[F.Column]:
        return [F.lit(table).alias("table_name"), F.lit(column).alias("column_name")]

    aside = [broken_rows(tables[table], column, tables[other], key, is_list).select(
        *named(table, column), F.to_json(F.struct(*tables[table].columns)).alias("row"))
        for table, column, other, key, is_list in REFERENCES]
    stored = publish_version(spark, reduce(DataFrame.unionAll, aside), QUARANTINE_TABLE)
    checked = [tables[table].agg(F.count(list_or_null(column) if is_list else F.col(column)).alias("checked_rows")).select(
        *named(table, column), "checked_rows") for table, column, _, _, is_list in REFERENCES]
    broken = stored.groupBy("table_name", "column_name").agg(F.count("*").alias("broken_rows"))
    return reduce(DataFrame.unionAll, checked).join(broken, ["table_name", "column_name"], "left").na.fill(0, ["broken_rows"])


_PLAIN = """SELECT '{0}' AS table_name, '{1}' AS column_name, CAST(count({1}) AS BIGINT) AS checked_rows,
  CAST(count(*) FILTER ({1} IS NOT NULL AND {1} NOT IN (SELECT {3} FROM {2} WHERE {3} IS NOT NULL)) AS BIGINT) AS broken_rows FROM {0}"""
_LIST = """SELECT '{0}' AS table_name, '{1}' AS column_name, CAST(count(*) AS BIGINT) AS checked_rows,
  CAST(count(*) FILTER ({1} IN (
    SELECT v FROM (SELECT v, unnest(string_split(v, ',')) AS x FROM (SELECT DISTINCT {1} AS v FROM {0}))
    WHERE NOT regexp_matches(x, '^ *[+-]?[0-9]+ *$')
       OR coalesce(TRY_CAST(trim(x) AS BIGINT), -1) NOT IN (SELECT {3} FROM {2} WHERE {3} IS NOT NULL))) AS BIGINT) AS broken_rows
FROM {0} WHERE lower(rtrim({1})) NOT IN ('', 'null')"""
REFERENCE_CHECK_SQL = "\nUNION ALL\n".join((_LIST if r[4] else _PLAIN).format(*r) for r in REFERENCES)


def reference_check_job(spark: SparkSession, root: str) -> DataFrame:
    names = sorted({name for r in REFERENCES for name in (r[0], r[2])})
    return reference_check(spark, dict(zip(names, read_tables(spark, root, *names))))
