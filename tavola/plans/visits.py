"""What members and guests do on their visits: dishes bought together, and members who keep coming.

A visit is a customer and a day.  Both jobs first reduce the sales to distinct
facts, so that repeated rows change nothing and busy customers weigh little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.cleaning import folded
from tavola.operators.relational import earliest_join_dates
from tavola.sources.tables import read_tables


def bought_together(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of dishes bought on the same visit, with their lift.

    A lift of 2 says that visits with both are twice as many as if the dishes had nothing to do with each
    other.  Dishes go by their name in lower case without trailing spaces.  The dishes of a visit are
    gathered in one row; there can't be more of them than on the menu.
    """
    dishes = menu.select("product_id", folded("product_name").alias("dish")).where(F.col("dish").isNotNull())
    visits = (sales.where(F.col("order_date").isNotNull()).join(dishes, "product_id")
              .groupBy("customer_id", "order_date").agg(F.array_sort(F.collect_set("dish")).alias("dishes")))
    # Visits with the same dishes are counted first, so that few rows are spread into pairs.
    kinds = visits.groupBy("dishes").agg(F.count("*").alias("visits"))
    # A pair of a dish with itself counts the visits with that dish, one without dishes all visits.
    none = F.array(F.struct(F.lit(None).cast("string").alias("dish_a"), F.lit(None).cast("string").alias("dish_b")))
    pairs = F.flatten(F.transform("dishes", lambda a: F.transform(
        F.filter("dishes", lambda b: b >= a), lambda b: F.struct(a.alias("dish_a"), b.alias("dish_b")))))
    counts = (kinds.select("visits", F.explode(F.concat(pairs, none)).alias("pair"))
              .groupBy("pair.dish_a", "pair.dish_b").agg(F.sum("visits").alias("visits")))
    single = counts.where("dish_a = dish_b")
    everything = counts.where("dish_a is null").select(F.col("visits").alias("all_visits"))
    return (counts.where("dish_a < dish_b").withColumnRenamed("visits", "visits_together")
            .join(single.select("dish_a", F.col("visits").alias("visits_a")), "dish_a")
            .join(single.select("dish_b", F.col("visits").alias("visits_b")), "dish_b")
            .crossJoin(F.broadcast(everything))
            .select("dish_a", "dish_b", "visits_together", "visits_a", "visits_b",
                    (F.col("visits_together").cast("double") * F.col("all_visits")
                     / (F.col("visits_a").cast("double") * F.col("visits_b"))).alias("lift")))


BOUGHT_TOGETHER_SQL = """
WITH v AS (SELECT DISTINCT customer_id, order_date, lower(rtrim(product_name)) AS dish
           FROM diner_sales JOIN diner_menu USING (product_id) WHERE order_date IS NOT NULL AND product_name IS NOT NULL),
n AS (SELECT dish, count(*) AS visits FROM v GROUP BY 1),
t AS (SELECT count(*) AS visits FROM (SELECT DISTINCT customer_id, order_date FROM v)),
p AS (SELECT a.dish AS dish_a, b.dish AS dish_b, count(*) AS visits
      FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.dish < b.dish GROUP BY 1, 2)
SELECT dish_a, dish_b, CAST(p.visits AS BIGINT) AS visits_together, CAST(a.visits AS BIGINT) AS visits_a,
  CAST(b.visits AS BIGINT) AS visits_b, p.visits::DOUBLE * t.visits / (a.visits::DOUBLE * b.visits) AS lift
FROM p JOIN n a ON a.dish = dish_a JOIN n b ON b.dish = dish_b CROSS JOIN t
"""


def bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return bought_together(*read_tables(spark, root, "diner_sales", "diner_menu"))


def cohort_retention(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Per joining month and number of months since: how many of its members visited, also in per cent.

    All members of a cohort count, those who never bought included.  Visits before joining don't count.
    """
    joined = earliest_join_dates(members).withColumn("cohort_month", F.trunc("join_date", "month"))
    sizes = joined.groupBy("cohort_month").agg(F.count("*").alias("members"))
    days = sales.where(F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    months_after = F.months_between(F.trunc("order_date", "month"), "cohort_month").cast("int")
    active = (days.join(joined, "customer_id").where("order_date >= join_date")
              .select("customer_id", "cohort_month", months_after.alias("months_after")).distinct()
              .groupBy("cohort_month", "months_after").agg(F.count("*").alias("active_members")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", "members", "active_members",
        (100.0 * F.col("active_members") / F.col("members")).alias("retention_pct"))


COHORT_RETENTION_SQL = """
WITH j AS (SELECT customer_id, min(join_date) AS joined, CAST(date_trunc('month', min(join_date)) AS DATE) AS cohort_month
           FROM diner_members WHERE join_date IS NOT NULL GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS members FROM j GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_after,
  CAST(any_value(members) AS BIGINT) AS members, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_members,
  100.0::DOUBLE * count(DISTINCT customer_id) / any_value(members) AS retention_pct
FROM diner_sales JOIN j USING (customer_id) JOIN n USING (cohort_month) WHERE order_date >= joined GROUP BY 1, 2
"""


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(*read_tables(spark, root, "diner_sales", "diner_members"))


OFFERED, TESTED_DAYS = 3, 28


def recommendations(sales: DataFrame, menu: DataFrame, offered: int = OFFERED, tested_days: int = TESTED_DAYS) -> DataFrame:
    """For each customer the most sold dishes that they never bought, and the same as of four weeks ago.

    Rows of kind ``offer`` build on all sales; those of kind ``test`` only on sales before the last ``tested_days``,
    so that what customers bought since shows how good they are.  The ranking of dishes is no longer than the menu.
    """
    dishes = menu.select("product_id", folded("product_name").alias("dish")).where(F.col("dish").isNotNull())
    sold = sales.where(F.col("order_date").isNotNull()).join(dishes, "product_id").select("customer_id", "order_date", "dish")
    recent = F.col("order_date") > F.date_sub("last", tested_days)
    kinds = F.when(recent, F.array(F.lit("offer"))).otherwise(F.array(F.lit("offer"), F.lit("test")))
    portions = (sold.crossJoin(F.broadcast(sold.agg(F.max("order_date").alias("last"))))
                .select("customer_id", "dish", F.explode(kinds).alias("kind"))
                .groupBy("kind", "customer_id", "dish").agg(F.count("*").alias("portions")))
    best = F.array_sort(F.collect_list(F.struct((-F.col("portions")).alias("fewer"), "dish")))
    ranked = (portions.groupBy("kind", "dish").agg(F.sum("portions").alias("portions"))
              .groupBy("kind").agg(F.transform(best, lambda x: x["dish"]).alias("ranked")))
    bought = portions.groupBy("kind", "customer_id").agg(F.collect_set("dish").alias("bought"))
    new = F.slice(F.array_except("ranked", "bought"), 1, offered)
    return bought.join(ranked, "kind").select("kind", "customer_id", F.posexplode(new).alias("place", "dish")).select(
        "kind", "customer_id", (F.col("place") + 1).alias("suggestion"), "dish")


RECOMMENDATIONS_SQL = """
WITH s AS (SELECT customer_id, order_date, lower(rtrim(product_name)) AS dish
           FROM diner_sales JOIN diner_menu USING (product_id) WHERE order_date IS NOT NULL AND product_name IS NOT NULL),
k AS (SELECT 'offer' AS kind, * FROM s UNION ALL SELECT 'test', * FROM s WHERE order_date <= (SELECT max(order_date) FROM s) - 28),
d AS (SELECT kind, dish, count(*) AS n FROM k GROUP BY 1, 2),
c AS (SELECT DISTINCT kind, customer_id FROM k)
SELECT kind, customer_id, CAST(row_number() OVER (PARTITION BY kind, customer_id ORDER BY n DESC, dish) AS INTEGER) AS suggestion, dish
FROM c JOIN d USING (kind) ANTI JOIN k USING (kind, customer_id, dish)
QUALIFY suggestion <= 3
"""


def recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    return recommendations(*read_tables(spark, root, "diner_sales", "diner_menu"))
