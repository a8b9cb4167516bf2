"""Cleaning and typing the raw delivery tables.

``customer_orders`` gets null where a modifier list only says "none";
``runner_orders`` gets typed pickup times, distances and durations.  Two
cancellation readings exist: the legacy recoding (which swaps
'null' and 'No Cancellation Made' and so leaves '' looking cancelled) and the
fixed one, where a null cancellation means the order went out.  Stored
results go to new table versions so reruns never mix with old output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.cleaning import (
    DOUBLE_PATTERN,
    MEASURES,
    cancellation_as_recoded,
    cancellation_or_null,
    is_given,
    list_or_null,
    read_fully,
    read_int,
    read_timestamp,
    typed_deliveries,
)
from tavola.functions.lists import raw_tokens
from tavola.sources.store import publish_version
from tavola.sources.tables import RAW_SCHEMAS, read_table, read_tables

CLEAN_ORDERS_TABLE = "customer_orders_clean"
CLEAN_DELIVERIES_TABLE = "runner_orders_clean"
FIXED_DELIVERIES_TABLE = "runner_orders_clean_fixed"
STRICT_DELIVERIES_TABLE = "runner_orders_typed"
RECIPES_TABLE = "pizza_recipes"
AUDIT_TABLE = "delivery_type_audit"
MODIFIER_PAIRS_VIEW = "modifier_pairs"


# SQL fragments over the raw tables, shared by the checks of many jobs.
CLEAN_ORDERS_CTE = """
co_clean AS (
  SELECT order_id, customer_id, pizza_id,
    CASE WHEN lower(rtrim(exclusions)) IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
    CASE WHEN lower(rtrim(extras)) IN ('', 'null') THEN NULL ELSE extras END AS extras,
    order_time
  FROM customer_orders)"""

_MEASURES_SQL = """
    order_id, runner_id,
    CASE WHEN regexp_matches(pickup_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
    CASE WHEN regexp_matches(d_txt, '^ *[+-]?[0-9]+(\\.[0-9]+)? *$')
         THEN TRY_CAST(trim(d_txt) AS DOUBLE) END AS distance,
    CASE WHEN regexp_matches(m_txt, '^ *[+-]?[0-9]+ *$')
         THEN TRY_CAST(trim(m_txt) AS INTEGER) END AS duration"""

UNITS_STRIPPED_SQL = """
  SELECT *,
    trim(CASE WHEN regexp_matches(distance, '(?i)km$')
              THEN regexp_replace(distance, '(?i)km', '', 'g') ELSE distance END) AS d_txt,
    trim(regexp_replace(duration, '(?i)(minutes|mins|minute)$', '')) AS m_txt
  FROM runner_orders"""

# runner_orders typed, with the legacy cancellation recoding.
RECODED_DELIVERIES_CTE = f"""
ro_clean AS (
  SELECT {_MEASURES_SQL},
    CASE WHEN lower(rtrim(cancellation)) = 'null' THEN 'No Cancellation Made'
         WHEN lower(rtrim(cancellation)) = 'no cancellation made' THEN NULL
         ELSE cancellation END AS cancellation
  FROM ({UNITS_STRIPPED_SQL}))"""

# runner_orders typed, keeping the raw cancellation text.
RAW_CANCELLATION_CTE = f"""
ro_typed AS (
  SELECT {_MEASURES_SQL}, cancellation
  FROM ({UNITS_STRIPPED_SQL}))"""

# runner_orders typed, cancellation null exactly when the order went out.
FIXED_DELIVERIES_CTE = f"""
ro_fixed AS (
  SELECT {_MEASURES_SQL},
    CASE WHEN lower(trim(cancellation)) IN ('', 'null', 'no cancellation made') THEN NULL
         ELSE cancellation END AS cancellation
  FROM ({UNITS_STRIPPED_SQL}))"""


# -- customer_orders --------------------------------------------------------

def clean_orders(co: DataFrame) -> DataFrame:
    """customer_orders with placeholder modifier lists turned into null."""
    return co.withColumns({"exclusions": list_or_null("exclusions"),
                           "extras": list_or_null("extras")})


CUSTOMER_ORDERS_CLEAN_SQL = f"WITH {CLEAN_ORDERS_CTE} SELECT * FROM co_clean"


def clean_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean customer_orders and store it as a new version of the clean table."""
    return publish_version(spark, clean_orders(read_table(spark, root, "customer_orders")),
                             CLEAN_ORDERS_TABLE)


# -- runner_orders ----------------------------------------------------------

def clean_deliveries(ro: DataFrame) -> DataFrame:
    """runner_orders typed, with the legacy cancellation recoding."""
    return typed_deliveries(ro, cancellation_as_recoded("cancellation"))


def clean_deliveries_fixed(ro: DataFrame) -> DataFrame:
    """runner_orders typed; cancellation is null exactly when delivered."""
    return typed_deliveries(ro, cancellation_or_null("cancellation"))


DELIVERIES_CLEAN_SQL = f"WITH {RECODED_DELIVERIES_CTE} SELECT * FROM ro_clean"
DELIVERIES_CLEAN_FIXED_SQL = f"WITH {FIXED_DELIVERIES_CTE} SELECT * FROM ro_fixed"


def clean_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_version(spark, clean_deliveries(read_table(spark, root, "runner_orders")),
                             CLEAN_DELIVERIES_TABLE)


def clean_deliveries_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_version(spark, clean_deliveries_fixed(read_table(spark, root, "runner_orders")),
                             FIXED_DELIVERIES_TABLE)


def retype_strict(ro: DataFrame) -> DataFrame:
    """Typed runner_orders that fails on any present but unreadable value.

    One unit at the end of a value is dropped; 'null' and null mean missing.  The check runs
    inside the same projection that converts the values, so there is one
    pass over the data and the error names the column and the value.
    """
    def strict(column: str) -> Column:
        kind, value = MEASURES[column][0], read_fully(column)
        message = F.concat(F.lit(f"runner_orders.{column}: cannot convert '"), F.col(column), F.lit(f"' to {kind}"))
        return (F.when(~is_given(column), F.lit(None).cast(kind)).when(value.isNotNull(), value)
                .otherwise(F.raise_error(message).cast(kind))).alias(column)

    return ro.select("order_id", "runner_id", *map(strict, MEASURES), "cancellation")


def retype_strict_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the strictly typed table; on a bad value nothing is published."""
    return publish_version(spark, retype_strict(read_table(spark, root, "runner_orders")),
                           STRICT_DELIVERIES_TABLE)


# -- recipes ----------------------------------------------------------------

def split_recipes(pr: DataFrame) -> DataFrame:
    """One row per comma token of each recipe; unreadable tokens give null."""
    token = F.explode(raw_tokens("toppings")).alias("_token")
    return pr.select("pizza_id", token).select("pizza_id", read_int("_token").alias("toppings"))


RECIPES_SPLIT_SQL = """
SELECT pizza_id,
  CASE WHEN regexp_matches(t, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(t) AS INTEGER) END AS toppings
FROM (SELECT pizza_id, unnest(string_split(toppings, ',')) AS t FROM pizza_recipes
      WHERE toppings IS NOT NULL)
"""


def split_recipes_job(spark: SparkSession, root: str) -> DataFrame:
    """Split recipes and publish them as the new version of the recipes table."""
    return publish_version(spark, split_recipes(read_table(spark, root, "pizza_recipes")),
                           RECIPES_TABLE)


# -- modifier pairs ---------------------------------------------------------

MODIFIER_PAIRS_QUERY = """
SELECT order_id, customer_id, pizza_id, order_time, exclusions_value, extras_value
FROM {orders}
LATERAL VIEW OUTER explode(split(exclusions, ',')) AS exclusions_value
LATERAL VIEW OUTER explode(split(extras, ',')) AS extras_value"""


def modifier_pairs(co_clean: DataFrame) -> DataFrame:
    """Every (exclusion token, extra token) pair of each cleaned pizza row.

    Tokens keep their spaces; a null list gives one null token, so a pizza
    yields max(1, exclusions) × max(1, extras) rows.  The pairs are built
    inside each row, so identical pizzas stay separate.
    """
    return co_clean.sparkSession.sql(MODIFIER_PAIRS_QUERY, orders=co_clean)


def publish_pairs_view(spark: SparkSession) -> DataFrame:
    """Define the view of all pairs in the catalog, over whatever version the cleaned orders' table has.

    It lasts as long as the catalog, so with a metastore other sessions can read it too.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {MODIFIER_PAIRS_VIEW} AS " + MODIFIER_PAIRS_QUERY.format(orders=CLEAN_ORDERS_TABLE))
    return spark.table(MODIFIER_PAIRS_VIEW)


MODIFIER_PAIRS_CTE = """
pairs AS (
  SELECT order_id, customer_id, pizza_id, order_time,
         unnest(CASE WHEN exclusions IS NULL THEN [NULL] ELSE string_split(exclusions, ',') END) AS exclusions_value,
         extras
  FROM co_clean),
pairs2 AS (
  SELECT order_id, customer_id, pizza_id, order_time, exclusions_value,
         unnest(CASE WHEN extras IS NULL THEN [NULL] ELSE string_split(extras, ',') END) AS extras_value
  FROM pairs)"""

MODIFIER_PAIRS_SQL = f"WITH {CLEAN_ORDERS_CTE}, {MODIFIER_PAIRS_CTE} SELECT * FROM pairs2"


def modifier_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Store cleaned orders, then publish the pairs as a named view over them."""
    clean_orders_job(spark, root)
    return publish_pairs_view(spark)


# -- audit ------------------------------------------------------------------

AUDITED_TABLES = ["customer_orders", "runner_orders", "runners",
                  "pizza_names", "pizza_recipes", "pizza_toppings"]

# Target types of the text measures of runner_orders; other columns keep
# their stored type.
TARGET_TYPES = {("runner_orders", "pickup_time"): "timestamp",
                ("runner_orders", "distance"): "double",
                ("runner_orders", "duration"): "int"}

_TYPE_NAMES = {"LongType": "bigint", "IntegerType": "int", "DoubleType": "double",
               "StringType": "string", "DateType": "date", "TimestampNTZType": "timestamp",
               "TimestampType": "timestamp"}


def _unreadable(c, target: str):
    if target == "timestamp":
        return c.isNotNull() & read_timestamp(c).isNull()
    if target == "double":
        return c.isNotNull() & ~c.rlike(DOUBLE_PATTERN)
    if target == "int":
        return c.isNotNull() & read_int(c).isNull()
    return F.lit(False)


def type_audit_of(name: str, df: DataFrame) -> DataFrame:
    """Per column of one table: target type, null rows and unreadable rows.

    One aggregate pass over the table, then the single result row is turned
    into one row per column.
    """
    specs = []
    aggs = []
    for i, field in enumerate(df.schema.fields):
        target = TARGET_TYPES.get((name, field.name),
                                  _TYPE_NAMES[type(field.dataType).__name__])
        specs.append((field.name, target))
        aggs.append(F.count_if(F.col(field.name).isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(_unreadable(F.col(field.name), target)).alias(f"u{i}"))
    one_row = df.agg(*aggs)
    per_column = F.explode(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                 F.lit(target).alias("data_type"), F.col(f"n{i}").alias("null_rows"),
                 F.col(f"u{i}").alias("uncastable_rows"))
        for i, (col, target) in enumerate(specs)]))
    return one_row.select(per_column.alias("c")).select("c.*")


def type_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """The audit of every given table, one row per column."""
    return reduce(DataFrame.unionByName, [type_audit_of(n, df) for n, df in tables.items()])


def _audit_sql() -> str:
    parts = []
    for table in AUDITED_TABLES:
        for field in RAW_SCHEMAS[table].fields:
            target = TARGET_TYPES.get((table, field.name),
                                      _TYPE_NAMES[type(field.dataType).__name__])
            c = field.name
            if target == "timestamp" and (table, c) in TARGET_TYPES:
                bad = (f"{c} IS NOT NULL AND NOT coalesce(regexp_matches({c}, "
                       f"'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
                       f"AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)")
            elif target == "double":
                bad = f"{c} IS NOT NULL AND NOT regexp_matches({c}, '^ *[+-]?[0-9]+(\\.[0-9]+)? *$')"
            elif target == "int" and (table, c) in TARGET_TYPES:
                bad = (f"{c} IS NOT NULL AND NOT (regexp_matches({c}, '^ *[+-]?[0-9]+ *$') "
                       f"AND TRY_CAST(trim({c}) AS INTEGER) IS NOT NULL)")
            else:
                bad = "false"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{target}' AS data_type, "
                f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
                f"CAST(count(*) FILTER (WHERE {bad}) AS BIGINT) AS uncastable_rows FROM {table}")
    return "\nUNION ALL\n".join(parts)


TYPE_AUDIT_SQL = _audit_sql()


def type_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return type_audit(dict(zip(AUDITED_TABLES, read_tables(spark, root, *AUDITED_TABLES))))


UNREADABLE = "SELECT '{0}' AS column_name, {0} AS raw_value, CAST(count(*) AS BIGINT) AS value_rows FROM runner_orders WHERE lower({0}) <> 'null' AND NOT coalesce({1}, false) GROUP BY {0}"
UNREADABLE_VALUES_SQL = "\nUNION ALL\n".join([
    UNREADABLE.format("pickup_time", "regexp_matches(pickup_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')"
                      " AND try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL"),
    UNREADABLE.format("distance", "regexp_matches(regexp_replace(distance, '(?i)km$', ''), '^ *[+-]?[0-9]+(\\.[0-9]+)? *$')"),
    UNREADABLE.format("duration", "regexp_matches(regexp_replace(duration, '(?i)(minutes|minute|mins)$', ''), '^ *[+-]?[0-9]+ *$')"
                      " AND TRY_CAST(trim(regexp_replace(duration, '(?i)(minutes|minute|mins)$', '')) AS INTEGER) IS NOT NULL"),
])


def unreadable_values(ro: DataFrame) -> DataFrame:
    """Each raw pickup time, distance and duration that is present but can't be read,
    with its number of rows; empty exactly when the strict retype succeeds."""
    values = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value"),
                                (is_given(name) & read_fully(name).isNull()).alias("bad")) for name in MEASURES])
    return (ro.select(F.explode(values).alias("v")).where("v.bad")
            .groupBy("v.column_name", "v.raw_value").agg(F.count("*").alias("value_rows")))


def unreadable_values_job(spark: SparkSession, root: str) -> DataFrame:
    return unreadable_values(read_table(spark, root, "runner_orders"))


# -- wide detail ------------------------------------------------------------

def order_detail(co_clean: DataFrame, pn: DataFrame, ro_clean: DataFrame) -> DataFrame:
    """One wide row per matching (pizza, name, delivery row); keys kept once."""
    return (co_clean.join(pn, "pizza_id", "inner")
            .join(ro_clean, "order_id", "inner")
            .select("order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time",
                    "pizza_name", "runner_id", "pickup_time", "distance", "duration",
                    "cancellation"))


ORDER_DETAIL_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, {RECODED_DELIVERIES_CTE}
SELECT c.order_id, c.customer_id, c.pizza_id, c.exclusions, c.extras, c.order_time,
       n.pizza_name, r.runner_id, r.pickup_time, r.distance, r.duration, r.cancellation
FROM co_clean c JOIN pizza_names n ON c.pizza_id = n.pizza_id
JOIN ro_clean r ON c.order_id = r.order_id
"""


def order_detail_job(spark: SparkSession, root: str) -> DataFrame:
    co, pn, ro = read_tables(spark, root, "customer_orders", "pizza_names", "runner_orders")
    return order_detail(clean_orders(co), pn, clean_deliveries(ro))


# -- the whole cleaning pass ------------------------------------------------

def cleaning_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the delivery cleaning end to end and return the typed runner_orders.

    Audits the six raw tables, stores cleaned orders, typed deliveries (the
    legacy cancellation recoding), the split recipes and unchanged copies of
    the lookup tables, each as a new table version, and publishes the
    modifier-pair view.  A rerun writes fresh versions with the same rows.
    """
    raw = dict(zip(AUDITED_TABLES, read_tables(spark, root, *AUDITED_TABLES)))
    publish_version(spark, type_audit(raw), AUDIT_TABLE)
    publish_version(spark, clean_orders(raw["customer_orders"]), CLEAN_ORDERS_TABLE)
    deliveries = publish_version(spark, clean_deliveries(raw["runner_orders"]),
                                   CLEAN_DELIVERIES_TABLE)
    publish_version(spark, split_recipes(raw["pizza_recipes"]), RECIPES_TABLE)
    for name in ("runners", "pizza_names", "pizza_toppings"):
        publish_version(spark, raw[name], name)
    publish_pairs_view(spark)
    return deliveries
