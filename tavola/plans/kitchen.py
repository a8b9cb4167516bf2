"""What the kitchen needs to know: what goes on each pizza, and how many to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.dates import EPOCH, seconds_between
from tavola.functions.lists import id_tokens
from tavola.sources.tables import read_table, read_tables


# -- what goes on each pizza --------------------------------------------------

def ingredient_list(co: DataFrame, pn: DataFrame, pr: DataFrame, pt: DataFrame) -> DataFrame:
    """For every pizza its name and toppings by name, such as ``Meatlovers: Basil, 2xEgg``.

    A standard topping has one portion unless it is excluded, and each time a topping is among the extras
    adds one.  Pizzas with the same changes are alike, so each kind is worked out once and then joined to
    the orders.  Ids that can't be read or have no name are passed over.
    """
    empty = F.array().cast("array<bigint>")
    standard = (pr.select("pizza_id", F.explode(id_tokens("toppings")).alias("id"))
                .groupBy("pizza_id").agg(F.collect_set("id").alias("standard")))
    pizzas = co.select("order_id", "pizza_id", F.coalesce("exclusions", F.lit("")).alias("without"),
                       F.coalesce("extras", F.lit("")).alias("extra"))
    keys = ["pizza_id", "without", "extra"]
    extras, without = id_tokens("extra"), id_tokens("without")
    kinds = (pizzas.where("pizza_id is not null").select(*keys).distinct().join(standard, "pizza_id", "left")
             .withColumn("base", F.array_except(F.coalesce("standard", empty), F.filter(without, lambda x: x.isNotNull()))))
    toppings = (kinds.select(*keys, F.explode(F.concat("base", extras)).alias("topping_id"))
                .groupBy(*keys, "topping_id").agg(F.count("*").alias("portions"))
                .join(pt.where("topping_name is not null"), "topping_id"))
    shown = F.transform(F.array_sort(F.collect_list(F.struct("topping_name", "topping_id", "portions"))), lambda t: F.concat(
        F.when(t["portions"] > 1, F.concat(t["portions"].cast("string"), F.lit("x"))).otherwise(""), t["topping_name"]))
    lists = toppings.groupBy(*keys).agg(F.array_join(shown, ", ").alias("toppings"))
    labels = kinds.select(*keys).join(pn, "pizza_id").join(lists, keys, "left").select(
        *keys, F.when(F.col("pizza_name").isNotNull(), F.concat_ws(": ", "pizza_name", "toppings")).alias("ingredients"))
    return pizzas.join(labels, keys, "left").select("order_id", "pizza_id", "ingredients")


_IDS = "list_filter(list_transform(string_split({}, ','), lambda x: CASE WHEN regexp_matches(x, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL)"
INGREDIENT_LIST_SQL = f"""
WITH s AS (SELECT DISTINCT pizza_id, unnest({_IDS.format('toppings')}) AS id FROM pizza_recipes),
k AS (SELECT row_number() OVER () AS n, * FROM customer_orders),
e AS (SELECT n, s.id FROM k JOIN s USING (pizza_id) WHERE NOT coalesce(list_contains({_IDS.format('exclusions')}, s.id), false)
      UNION ALL SELECT n, unnest({_IDS.format('extras')}) FROM k),
p AS (SELECT n, id, count(*) AS portions FROM e GROUP BY 1, 2),
l AS (SELECT n, string_agg(CASE WHEN portions > 1 THEN portions || 'x' ELSE '' END || topping_name, ', ' ORDER BY topping_name, id) AS l
      FROM p JOIN pizza_toppings ON id = topping_id WHERE topping_name IS NOT NULL GROUP BY 1)
SELECT order_id, pizza_id, pizza_name || coalesce(': ' || l, '') AS ingredients
FROM k LEFT JOIN l USING (n) LEFT JOIN pizza_names USING (pizza_id)
"""


def ingredient_list_job(spark: SparkSession, root: str) -> DataFrame:
    return ingredient_list(*read_tables(spark, root, "customer_orders", "pizza_names", "pizza_recipes", "pizza_toppings"))


# -- pizzas that customers invent -------------------------------------------------

def custom_pizzas(co: DataFrame, pr: DataFrame, pt: DataFrame) -> DataFrame:
    """Topping combinations that were ordered but that no recipe has, with their pizzas and customers, most ordered first.

    A combination is what is on the pizza: its standard toppings less the exclusions, plus the extras, however many
    portions.  Unknown toppings are passed over, and pizzas without a recipe or toppings left out.  Each kind of
    change is worked out once and then joined to the orders, which are counted by customer before.
    """
    empty, keys = F.array().cast("array<bigint>"), ["pizza_id", "without", "extra"]
    known = pt.select(F.col("topping_id").cast("bigint").alias("id")).distinct()
    combined = F.array_join(F.array_sort(F.collect_set("id")), ", ").alias("topping_ids")
    recipes = pr.select("pizza_id", F.explode_outer(id_tokens("toppings")).alias("id"))
    menu = recipes.join(known, "id").groupBy("pizza_id").agg(combined).select("topping_ids").distinct()
    pizzas = (co.groupBy("pizza_id", F.coalesce("exclusions", F.lit("")).alias("without"), F.coalesce("extras", F.lit("")).alias("extra"),
                         "customer_id").agg(F.count("*").alias("pizzas")))
    standard = recipes.groupBy("pizza_id").agg(F.collect_set("id").alias("standard"))
    toppings = F.concat(F.array_except("standard", F.coalesce(id_tokens("without"), empty)), F.coalesce(id_tokens("extra"), empty))
    kinds = (pizzas.select(*keys).distinct().join(standard, "pizza_id").select(*keys, F.explode(toppings).alias("id"))
             .join(known, "id").groupBy(*keys).agg(combined).join(menu, "topping_ids", "left_anti"))
    return (pizzas.join(kinds, keys).groupBy("topping_ids")
            .agg(F.sum("pizzas").alias("pizzas"), F.count_distinct("customer_id").alias("customers")).orderBy(F.desc("pizzas")))


CUSTOM_PIZZAS_SQL = f"""
WITH s AS (SELECT DISTINCT pizza_id, unnest({_IDS.format('toppings')}) AS id FROM pizza_recipes),
k AS (SELECT row_number() OVER () AS n, * FROM customer_orders WHERE pizza_id IN (SELECT pizza_id FROM pizza_recipes)),
e AS (SELECT n, s.id FROM k JOIN s USING (pizza_id) WHERE NOT coalesce(list_contains({_IDS.format('exclusions')}, s.id), false)
      UNION SELECT n, unnest({_IDS.format('extras')}) FROM k),
c AS (SELECT n, string_agg(id::VARCHAR, ', ' ORDER BY id) AS topping_ids FROM e WHERE id IN (SELECT topping_id FROM pizza_toppings) GROUP BY 1),
m AS (SELECT string_agg(id::VARCHAR, ', ' ORDER BY id) AS topping_ids FROM s WHERE id IN (SELECT topping_id FROM pizza_toppings) GROUP BY pizza_id)
SELECT topping_ids, count(*) AS pizzas, count(DISTINCT customer_id) AS customers
FROM c JOIN k USING (n) WHERE topping_ids NOT IN (SELECT topping_ids FROM m) GROUP BY 1 ORDER BY 2 DESC
"""


def custom_pizzas_job(spark: SparkSession, root: str) -> DataFrame:
    return custom_pizzas(*read_tables(spark, root, "customer_orders", "pizza_recipes", "pizza_toppings"))


# -- how many pizzas to expect ------------------------------------------------

WEEKS = 8  # weeks that a forecast looks back
FADING = 0.9  # weight of a week against the one after it
TESTED_DAYS, COMING_DAYS = 28, 7


def demand_forecast(co: DataFrame, weeks: int = WEEKS, fading: float = FADING) -> DataFrame:
    """Pizzas per hour: the last four weeks as a test of the forecast, and the week to come.

    An hour is forecast as the mean of the same hour of the week in the ``weeks`` before, where
    recent weeks weigh more and weeks before the first order don't count.  The tested days are forecast
    only from what came before them.  Orders are counted by hour first; all else is done on those few rows.
    """
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    hours = (co.where(F.col("order_time").isNotNull())
             .groupBy(F.floor(seconds_between(epoch, F.col("order_time")) / 3600).alias("hour"))
             .agg(F.count("*").alias("pizzas")))
    span = hours.agg(F.floor(F.min("hour") / 24).alias("first_day"), F.floor(F.max("hour") / 24).alias("last_day"))
    # Hours to forecast; each looks back from the first hour that must not be known.
    offset = F.explode(F.sequence(F.lit(1 - TESTED_DAYS) * 24, F.lit(COMING_DAYS + 1) * 24 - 1))
    asked = (span.where("last_day is not null").select("*", offset.alias("offset"))
             .withColumn("hour", F.col("last_day") * 24 + F.col("offset"))
             .withColumn("unknown", F.when(F.col("offset") < 24, F.col("last_day") + 1 - TESTED_DAYS).otherwise(F.col("last_day") + 1) * 24))
    # The last hour of the same kind before it, and those of the weeks before that.
    latest = F.col("hour") - F.ceil((F.col("hour") - F.col("unknown") + 1) / 168) * 168
    looked = (asked.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))).withColumn("seen", latest - F.col("back") * 168)
              .where(F.col("seen") >= F.col("first_day") * 24))
    weight = F.pow(F.lit(fading), F.col("back"))
    past = hours.select(F.col("hour").alias("seen"), F.col("pizzas").alias("then"))
    means = looked.join(past, "seen", "left").groupBy("hour").agg(
        (F.sum(weight * F.coalesce("then", F.lit(0))) / F.sum(weight)).alias("mean"))
    start = epoch + F.make_dt_interval(F.lit(0), F.col("hour").cast("int"))
    return asked.join(hours, "hour", "left").join(means, "hour", "left").select(
        start.alias("window_start"), F.when(F.col("offset") < 24, F.coalesce("pizzas", F.lit(0))).alias("pizzas"),
        F.coalesce("mean", F.lit(0.0)).alias("predicted_pizzas"))


def demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return demand_forecast(read_table(spark, root, "customer_orders"))
