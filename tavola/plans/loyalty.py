"""Restaurant loyalty analytics over diner_sales, diner_menu and diner_members.

Sales join the menu on product_id (sales of unknown products drop out).  A
customer's join date is their earliest non-null join date; customers without
one are not members.  Points are 10 per dollar, doubled for the bonus dish.
Several jobs keep the quirks of the legacy loyalty report (row counts
called "days", a week-number promotion that ignores the year); their
``_fixed`` twins answer the question the report asked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions.cleaning import folded
from tavola.functions.dates import sunday_week
from tavola.functions.numbers import rounded_ratio, sql_rounded_ratio
from tavola.operators.relational import (
    dealt,
    earliest_join_dates,
    rank_by_counting,
    top_one_per_group,
)
from tavola.sources.store import publish_version
from tavola.sources.tables import read_tables

# Defaults of the loyalty scheme.
BONUS_PRODUCT = "sushi"
POINTS_PER_DOLLAR = 10
BONUS_FACTOR = 2
PROMOTION_DAYS = 7
PROMOTION_CUTOFF = dt.date(2021, 1, 31)

MEMBER_PURCHASES_TABLE = "loyalty_member_purchases"


def _tables(spark, root, *names):
    return read_tables(spark, root, *names)


def matched_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales joined to the menu; sales of unknown or null products drop out."""
    return sales.join(menu, "product_id", "inner")


def member_sales(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Matched sales of members, each with the member's join date.

    Sales are dealt by customer, so what is counted by customer needs no further shuffle.  They
    stream past the join dates, of which a task holds its customers' only, and are never sorted.
    """
    return (matched_sales(dealt(sales, "customer_id"), menu)
            .join(earliest_join_dates(members).hint("shuffle_hash"), "customer_id", "inner"))


def points_expr(bonus: str = BONUS_PRODUCT, rate: int = POINTS_PER_DOLLAR,
                factor: int = BONUS_FACTOR):
    """Points a matched sale earns: price × rate, × factor for the bonus dish."""
    price = F.col("price").cast("bigint")
    return F.when(folded("product_name") == bonus.lower(), price * (rate * factor)) \
        .otherwise(price * rate)


# -- totals and visits ----------------------------------------------------

def total_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total amount each customer spent; null when all their prices are null."""
    return (matched_sales(sales, menu).groupBy("customer_id")
            .agg(F.sum(F.col("price").cast("bigint")).alias("total_amount_per_customer")))


TOTAL_SPEND_SQL = """
SELECT s.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_amount_per_customer
FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""


def total_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return total_spend(*_tables(spark, root, "diner_sales", "diner_menu"))


def visit_days(sales: DataFrame) -> DataFrame:
    """The report's 'days visited': dated purchase rows, as text '<n> days'."""
    n = F.count("order_date")
    return sales.groupBy("customer_id").agg(
        F.concat(n.cast("string"), F.lit(" days")).alias("no_of_days_spent_at_the_restaurant"))


VISIT_DAYS_SQL = """
SELECT customer_id, CAST(COUNT(order_date) AS VARCHAR) || ' days' AS no_of_days_spent_at_the_restaurant
FROM diner_sales GROUP BY customer_id
"""


def visit_days_job(spark: SparkSession, root: str) -> DataFrame:
    return visit_days(*_tables(spark, root, "diner_sales"))


def visit_days_fixed(sales: DataFrame) -> DataFrame:
    """Distinct days each customer visited."""
    return sales.groupBy("customer_id").agg(F.count_distinct("order_date").alias("visit_days"))


VISIT_DAYS_FIXED_SQL = """
SELECT customer_id, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS visit_days
FROM diner_sales GROUP BY customer_id
"""


def visit_days_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return visit_days_fixed(*_tables(spark, root, "diner_sales"))


# -- items ----------------------------------------------------------------

def first_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The report's 'first item': any bought item is allowed, so pin the smallest name."""
    return (matched_sales(sales, menu).groupBy("customer_id")
            .agg(F.min("product_name").alias("first_item_ordered")))


FIRST_ITEM_SQL = """
SELECT s.customer_id, MIN(m.product_name) AS first_item_ordered
FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""


def first_item_job(spark: SparkSession, root: str) -> DataFrame:
    return first_item(*_tables(spark, root, "diner_sales", "diner_menu"))


def _items_on_extreme_date(rows: DataFrame, keys: list[str], latest: bool) -> DataFrame:
    """Distinct rows of each group on its earliest (or latest) order_date."""
    # A group has at most one distinct row for each day and dish.
    from_edge = Window.partitionBy(*keys).orderBy(F.desc("order_date") if latest else F.asc("order_date"))
    return (rows.distinct().withColumn("_edge", F.first("order_date").over(from_edge))
            .where(F.col("order_date") == F.col("_edge")).drop("_edge"))


def first_item_fixed(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Every distinct item each customer bought on their earliest purchase date."""
    rows = (matched_sales(dealt(sales, "customer_id"), menu)
            .where(F.col("order_date").isNotNull() & F.col("product_name").isNotNull())
            .select("customer_id", "order_date", "product_name"))
    firsts = _items_on_extreme_date(rows, ["customer_id"], latest=False)
    return (firsts.select("customer_id", F.col("product_name").alias("first_item_ordered"))
            .distinct())


FIRST_ITEM_FIXED_SQL = """
WITH r AS (
  SELECT s.customer_id, s.order_date, m.product_name
  FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
  WHERE s.order_date IS NOT NULL AND m.product_name IS NOT NULL),
f AS (SELECT customer_id, MIN(order_date) AS d FROM r GROUP BY customer_id)
SELECT DISTINCT r.customer_id, r.product_name AS first_item_ordered
FROM r JOIN f ON r.customer_id = f.customer_id AND r.order_date = f.d
"""


def first_item_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return first_item_fixed(*_tables(spark, root, "diner_sales", "diner_menu"))


def top_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The most purchased product overall; ties to the smallest name, then id."""
    counts = (matched_sales(sales, menu).groupBy("product_id", "product_name")
              .agg(F.count(F.lit(1)).alias("no_of_times_purchased")))
    return (counts.orderBy(F.col("no_of_times_purchased").desc(),
                           F.col("product_name").asc_nulls_last(),
                           F.col("product_id").asc())
            .limit(1).select("product_name", "no_of_times_purchased"))


TOP_ITEM_SQL = """
SELECT m.product_name, CAST(COUNT(*) AS BIGINT) AS no_of_times_purchased
FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY m.product_id, m.product_name
ORDER BY COUNT(*) DESC, m.product_name ASC NULLS LAST, m.product_id ASC
LIMIT 1
"""


def top_item_job(spark: SparkSession, root: str) -> DataFrame:
    return top_item(*_tables(spark, root, "diner_sales", "diner_menu"))


def favorite_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought item by name; ties to the smallest name."""
    counts = (matched_sales(sales, menu).where(F.col("product_name").isNotNull())
              .groupBy("customer_id", "product_name")
              .agg(F.count(F.lit(1)).alias("product_count")))
    best = top_one_per_group(counts, ["customer_id"],
                             [F.col("product_count").desc(), F.col("product_name").asc()])
    return best.select("customer_id", "product_count", "product_name")


FAVORITE_ITEM_SQL = """
WITH c AS (
  SELECT s.customer_id, m.product_name, COUNT(*) AS product_count
  FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
  WHERE m.product_name IS NOT NULL
  GROUP BY s.customer_id, m.product_name),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
        ORDER BY product_count DESC, product_name ASC) AS rn FROM c)
SELECT customer_id, CAST(product_count AS BIGINT) AS product_count, product_name FROM r WHERE rn = 1
"""


def favorite_item_job(spark: SparkSession, root: str) -> DataFrame:
    return favorite_item(*_tables(spark, root, "diner_sales", "diner_menu"))


# -- membership -----------------------------------------------------------

def first_after_join(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items each member bought on their first purchase date on or after joining."""
    rows = (member_sales(sales, menu, members)
            .where(F.col("order_date") >= F.col("join_date"))
            .select("customer_id", "order_date", "product_name"))
    firsts = _items_on_extreme_date(rows, ["customer_id"], latest=False)
    return (firsts.where(F.col("product_name").isNotNull())
            .select("customer_id", "product_name").distinct())


_MEMBER_SALES_SQL = """
WITH j AS (SELECT customer_id, MIN(join_date) AS join_date FROM diner_members
           WHERE join_date IS NOT NULL GROUP BY customer_id),
ms AS (SELECT s.customer_id, s.order_date, m.product_name, m.price, j.join_date
       FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
       JOIN j ON s.customer_id = j.customer_id)
"""

FIRST_AFTER_JOIN_SQL = _MEMBER_SALES_SQL + """,
a AS (SELECT * FROM ms WHERE order_date >= join_date),
f AS (SELECT customer_id, MIN(order_date) AS d FROM a GROUP BY customer_id)
SELECT DISTINCT a.customer_id, a.product_name
FROM a JOIN f ON a.customer_id = f.customer_id AND a.order_date = f.d
WHERE a.product_name IS NOT NULL
"""


def first_after_join_job(spark: SparkSession, root: str) -> DataFrame:
    return first_after_join(*_tables(spark, root, "diner_sales", "diner_menu", "diner_members"))


def last_before_join(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """The report's version: latest date and greatest item name before joining,
    possibly from different days."""
    # One row per (member, item) first: the string maximum then runs over a
    # few rows per member instead of sorting every purchase.
    items = (member_sales(sales, menu, members)
             .where(F.col("order_date") < F.col("join_date"))
             .groupBy("customer_id", "join_date", "product_name")
             .agg(F.max("order_date").alias("_last")))
    return (items.groupBy("customer_id", "join_date")
            .agg(F.max("_last").alias("last_purchase_date"),
                 F.max("product_name").alias("last_purchased_item"))
            .select("customer_id", "last_purchase_date", "last_purchased_item", "join_date"))


LAST_BEFORE_JOIN_SQL = _MEMBER_SALES_SQL + """
SELECT customer_id, MAX(order_date) AS last_purchase_date,
       MAX(product_name) AS last_purchased_item, join_date
FROM ms WHERE order_date < join_date
GROUP BY customer_id, join_date
"""


def last_before_join_job(spark: SparkSession, root: str) -> DataFrame:
    return last_before_join(*_tables(spark, root, "diner_sales", "diner_menu", "diner_members"))


def last_before_join_fixed(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every distinct item each member bought on their last date before joining."""
    rows = (member_sales(sales, menu, members)
            .where((F.col("order_date") < F.col("join_date")) & F.col("product_name").isNotNull())
            .select("customer_id", "join_date", "order_date", "product_name"))
    lasts = _items_on_extreme_date(rows, ["customer_id", "join_date"], latest=True)
    return (lasts.select("customer_id",
                         F.col("order_date").alias("last_purchase_date"),
                         F.col("product_name").alias("last_purchased_item"),
                         "join_date").distinct())


LAST_BEFORE_JOIN_FIXED_SQL = _MEMBER_SALES_SQL + """,
b AS (SELECT * FROM ms WHERE order_date < join_date AND product_name IS NOT NULL),
l AS (SELECT customer_id, MAX(order_date) AS d FROM b GROUP BY customer_id)
SELECT DISTINCT b.customer_id, b.order_date AS last_purchase_date,
       b.product_name AS last_purchased_item, b.join_date
FROM b JOIN l ON b.customer_id = l.customer_id AND b.order_date = l.d
"""


def last_before_join_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return last_before_join_fixed(*_tables(spark, root, "diner_sales", "diner_menu", "diner_members"))


def spend_before_join(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items and amount ('<sum> $') each member bought before joining."""
    total = F.sum(F.col("price").cast("bigint"))
    return (member_sales(sales, menu, members)
            .where(F.col("order_date") < F.col("join_date"))
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_items"),
                 F.concat_ws("", total.cast("string"), F.lit(" $")).alias("amount_spent")))


SPEND_BEFORE_JOIN_SQL = _MEMBER_SALES_SQL + """
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS total_items,
       concat_ws('', CAST(CAST(SUM(price) AS BIGINT) AS VARCHAR), ' $') AS amount_spent
FROM ms WHERE order_date < join_date GROUP BY customer_id
"""


def spend_before_join_job(spark: SparkSession, root: str) -> DataFrame:
    return spend_before_join(*_tables(spark, root, "diner_sales", "diner_menu", "diner_members"))


# -- points ---------------------------------------------------------------

def points(sales: DataFrame, menu: DataFrame, bonus: str = BONUS_PRODUCT,
           rate: int = POINTS_PER_DOLLAR, factor: int = BONUS_FACTOR) -> DataFrame:
    """Points per customer: rate per dollar, × factor for the bonus dish."""
    return (matched_sales(sales, menu).groupBy("customer_id")
            .agg(F.sum(points_expr(bonus, rate, factor)).alias("points_for_each_customer")))


POINTS_SQL = """
SELECT s.customer_id,
  CAST(SUM(CASE WHEN lower(rtrim(m.product_name)) = 'sushi' THEN m.price * 20
           ELSE m.price * 10 END) AS BIGINT) AS points_for_each_customer
FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""


def points_job(spark: SparkSession, root: str) -> DataFrame:
    return points(*_tables(spark, root, "diner_sales", "diner_menu"))


def join_week_points(sales: DataFrame, menu: DataFrame, members: DataFrame,
                     rate: int = POINTS_PER_DOLLAR, factor: int = BONUS_FACTOR) -> DataFrame:
    """The report's promotion: double on or after joining within the join date's
    week number, in any year; no bonus dish and no cutoff."""
    price = F.col("price").cast("bigint")
    doubled = ((F.col("order_date") >= F.col("join_date"))
               & (sunday_week("order_date") == sunday_week("join_date")))
    earned = F.when(doubled, price * (rate * factor)).otherwise(price * rate)
    return (member_sales(sales, menu, members).groupBy("customer_id")
            .agg(F.sum(earned).alias("summed_points")))


_WEEK = "((dayofyear({d}) + dayofweek(date_trunc('year', {d})) - 1) // 7 + 1)"

JOIN_WEEK_POINTS_SQL = _MEMBER_SALES_SQL + f"""
SELECT customer_id,
  CAST(SUM(CASE WHEN order_date >= join_date
                 AND {_WEEK.format(d='order_date')} = {_WEEK.format(d='join_date')}
           THEN price * 20 ELSE price * 10 END) AS BIGINT) AS summed_points
FROM ms GROUP BY customer_id
"""


def join_week_points_job(spark: SparkSession, root: str) -> DataFrame:
    return join_week_points(*_tables(spark, root, "diner_sales", "diner_menu", "diner_members"))


def first_week_points(bonus: str = BONUS_PRODUCT, rate: int = POINTS_PER_DOLLAR, factor: int = BONUS_FACTOR,
                      promotion_days: int = PROMOTION_DAYS) -> F.Column:
    """Points a member's sale earns: multiplied in the first week of membership or for the bonus dish, never both."""
    price = F.col("price").cast("bigint")
    first_week = F.col("order_date").between(
        F.col("join_date"), F.date_add("join_date", promotion_days - 1))
    doubled = first_week | (F.coalesce(folded("product_name") == bonus.lower(), F.lit(False)))
    return F.when(doubled, price * (rate * factor)).otherwise(price * rate)


def join_week_points_fixed(sales: DataFrame, menu: DataFrame, members: DataFrame,
                           cutoff: dt.date = PROMOTION_CUTOFF, bonus: str = BONUS_PRODUCT,
                           rate: int = POINTS_PER_DOLLAR, factor: int = BONUS_FACTOR,
                           promotion_days: int = PROMOTION_DAYS) -> DataFrame:
    """Members' points up to ``cutoff``: double in the first week of membership
    or for the bonus dish (never both), otherwise the base rate."""
    return (member_sales(sales, menu, members)
            .where(F.col("order_date") <= F.lit(cutoff))
            .groupBy("customer_id")
            .agg(F.sum(first_week_points(bonus, rate, factor, promotion_days)).alias("summed_points")))


JOIN_WEEK_POINTS_FIXED_SQL = _MEMBER_SALES_SQL + """
SELECT customer_id,
  CAST(SUM(CASE WHEN order_date BETWEEN join_date AND join_date + 6
                  OR lower(rtrim(product_name)) = 'sushi'
           THEN price * 20 ELSE price * 10 END) AS BIGINT) AS summed_points
FROM ms WHERE order_date <= DATE '2021-01-31' GROUP BY customer_id
"""


def join_week_points_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return join_week_points_fixed(*_tables(spark, root, "diner_sales", "diner_menu", "diner_members"))


# -- members' purchase table ----------------------------------------------

def member_flag(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every matched purchase of a member with a Y/N flag for 'after joining'."""
    flag = F.when(F.col("order_date") < F.col("join_date"), F.lit("N")).otherwise(F.lit("Y"))
    return member_sales(sales, menu, members).select(
        "customer_id", "order_date", "product_name", "price", flag.alias("member"))


MEMBER_FLAG_SQL = _MEMBER_SALES_SQL + """
SELECT customer_id, order_date, product_name, price,
       CASE WHEN order_date < join_date THEN 'N' ELSE 'Y' END AS member
FROM ms
"""


def member_flag_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the members' purchase table and store it as a new table version."""
    flagged = member_flag(*_tables(spark, root, "diner_sales", "diner_menu", "diner_members"))
    return publish_version(spark, flagged, MEMBER_PURCHASES_TABLE)


def member_rank(flagged: DataFrame) -> DataFrame:
    """Rank each member's 'Y' purchases by date (1, 1, 3); 'N' rows get null."""
    ranked = rank_by_counting(flagged, ["customer_id", "member"], "order_date", "rankings")
    return ranked.withColumn("rankings", F.when(F.col("member") == "Y", F.col("rankings")))


MEMBER_RANK_SQL = _MEMBER_SALES_SQL + """,
f AS (SELECT customer_id, order_date, product_name, price,
             CASE WHEN order_date < join_date THEN 'N' ELSE 'Y' END AS member FROM ms)
SELECT *, CASE WHEN member = 'Y' THEN CAST(RANK() OVER (PARTITION BY customer_id, member
            ORDER BY order_date ASC NULLS FIRST) AS INTEGER) END AS rankings
FROM f
"""


def member_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return member_rank(member_flag(*_tables(spark, root, "diner_sales", "diner_menu", "diner_members")))


# -- profile --------------------------------------------------------------

def loyalty_summary(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """One profile row per customer: spend, visit days, points and join date."""
    rows = sales.join(menu, "product_id", "left")
    profile = rows.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.col("price").cast("bigint")), F.lit(0)).alias("total_spend"),
        F.count_distinct("order_date").alias("visit_days"),
        F.coalesce(F.sum(points_expr()), F.lit(0)).cast("bigint").alias("points"))
    return (profile.join(earliest_join_dates(members), "customer_id", "left")
            .select("customer_id", "total_spend", "visit_days", "points", "join_date"))


LOYALTY_SUMMARY_SQL = """
WITH j AS (SELECT customer_id, MIN(join_date) AS join_date FROM diner_members
           WHERE join_date IS NOT NULL GROUP BY customer_id),
p AS (
  SELECT s.customer_id,
    CAST(COALESCE(SUM(m.price), 0) AS BIGINT) AS total_spend,
    CAST(COUNT(DISTINCT s.order_date) AS BIGINT) AS visit_days,
    CAST(COALESCE(SUM(CASE WHEN lower(rtrim(m.product_name)) = 'sushi' THEN m.price * 20
                           ELSE m.price * 10 END), 0) AS BIGINT) AS points
  FROM diner_sales s LEFT JOIN diner_menu m ON s.product_id = m.product_id
  GROUP BY s.customer_id)
SELECT p.customer_id, p.total_spend, p.visit_days, p.points, j.join_date
FROM p LEFT JOIN j ON p.customer_id = j.customer_id
"""


def loyalty_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return loyalty_summary(*_tables(spark, root, "diner_sales", "diner_menu", "diner_members"))


# -- conversion -------------------------------------------------------------

def member_conversion(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """How members behaved before and after joining.

    Per member with a matched, dated purchase: first purchase date, days from
    it to joining (negative when they joined first), distinct visit days and
    spend before and after joining, and spend per visit day in each period
    (2 places, halves away from zero; null without visits).
    """
    # Visit days first (customer, day), then per member: two plain levels
    # instead of two distinct counts, which Spark would plan by tripling rows.
    days = (member_sales(sales, menu, members).where(F.col("order_date").isNotNull())
            .groupBy("customer_id", "join_date", "order_date")
            .agg(F.sum(F.col("price").cast("bigint")).alias("_spend")))
    before = F.col("order_date") < F.col("join_date")
    per_member = days.groupBy("customer_id", "join_date").agg(
        F.min("order_date").alias("first_purchase"),
        F.count_if(before).alias("visits_before"),
        F.count_if(~before).alias("visits_after"),
        F.coalesce(F.sum(F.when(before, F.col("_spend"))), F.lit(0)).alias("spend_before"),
        F.coalesce(F.sum(F.when(~before, F.col("_spend"))), F.lit(0)).alias("spend_after"))
    return per_member.select(
        "customer_id", "join_date", "first_purchase",
        F.datediff("join_date", "first_purchase").alias("days_to_join"),
        "visits_before", "visits_after", "spend_before", "spend_after",
        rounded_ratio(F.col("spend_before"), F.col("visits_before"), 2).alias("avg_visit_spend_before"),
        rounded_ratio(F.col("spend_after"), F.col("visits_after"), 2).alias("avg_visit_spend_after"))


def _conversion_sql() -> str:
    return _MEMBER_SALES_SQL + f""",
p AS (
  SELECT customer_id, join_date, MIN(order_date) AS first_purchase,
    COUNT(DISTINCT CASE WHEN order_date < join_date THEN order_date END) AS visits_before,
    COUNT(DISTINCT CASE WHEN order_date >= join_date THEN order_date END) AS visits_after,
    COALESCE(SUM(CASE WHEN order_date < join_date THEN price END), 0) AS spend_before,
    COALESCE(SUM(CASE WHEN order_date >= join_date THEN price END), 0) AS spend_after
  FROM ms WHERE order_date IS NOT NULL GROUP BY customer_id, join_date)
SELECT customer_id, join_date, first_purchase, CAST(join_date - first_purchase AS INTEGER) AS days_to_join,
  CAST(visits_before AS BIGINT) AS visits_before, CAST(visits_after AS BIGINT) AS visits_after,
  CAST(spend_before AS BIGINT) AS spend_before, CAST(spend_after AS BIGINT) AS spend_after,
  {sql_rounded_ratio('spend_before', 'visits_before', 2)} AS avg_visit_spend_before,
  {sql_rounded_ratio('spend_after', 'visits_after', 2)} AS avg_visit_spend_after
FROM p
"""


MEMBER_CONVERSION_SQL = _conversion_sql()


def member_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    return member_conversion(*_tables(spark, root, "diner_sales", "diner_menu", "diner_members"))


# -- value segments ---------------------------------------------------------

# Rank accuracy of the quartile sketch (error at most 1/SEGMENT_ACCURACY of customers).
SEGMENT_ACCURACY = 100_000


def value_segments(sales: DataFrame, menu: DataFrame, accuracy: int = SEGMENT_ACCURACY) -> DataFrame:
    """Recency, frequency and spend quartile scores per restaurant customer.

    recency_days counts days from the customer's last dated visit to the
    latest visit in the data; frequency is distinct visit days; monetary is
    the spend on menu items.  Quartile boundaries over customers come from
    Spark's mergeable quantile sketch (one partial sketch per task, merged
    into a single row), so no task holds every customer.  Scores run 1 to 4,
    4 being best (recent, frequent, high spend); rfm joins the three scores.
    """
    rows = sales.join(menu, "product_id", "left")
    latest = sales.agg(F.max("order_date").alias("_latest"))
    per_customer = rows.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_date").alias("frequency"),
        F.coalesce(F.sum(F.col("price").cast("bigint")), F.lit(0)).alias("monetary"))
    measures = (per_customer.crossJoin(F.broadcast(latest))
                .select("customer_id", F.datediff("_latest", "_last").alias("recency_days"),
                        "frequency", "monetary"))
    quarters = [0.25, 0.5, 0.75]
    bounds = measures.agg(*[F.percentile_approx(c, quarters, accuracy).alias(f"_q_{c}")
                            for c in ("recency_days", "frequency", "monetary")])

    def score(c: str) -> F.Column:
        above = [(F.col(c) > F.col(f"_q_{c}")[i]).cast("int") for i in range(3)]
        return F.when(F.col(c).isNotNull(), above[0] + above[1] + above[2] + 1)

    scored = measures.crossJoin(F.broadcast(bounds)).select(
        "customer_id", "recency_days", "frequency", "monetary",
        (5 - score("recency_days")).alias("r_score"),
        score("frequency").alias("f_score"), score("monetary").alias("m_score"))
    return scored.withColumn("rfm", F.concat(*[F.col(c).cast("string")
                                               for c in ("r_score", "f_score", "m_score")]))


CUSTOMER_MEASURES_SQL = """
WITH l AS (SELECT MAX(order_date) AS latest FROM diner_sales)
SELECT s.customer_id, CAST(l.latest - MAX(s.order_date) AS INTEGER) AS recency_days,
       CAST(COUNT(DISTINCT s.order_date) AS BIGINT) AS frequency,
       CAST(COALESCE(SUM(m.price), 0) AS BIGINT) AS monetary
FROM diner_sales s LEFT JOIN diner_menu m ON s.product_id = m.product_id, l
GROUP BY s.customer_id, l.latest
"""


def value_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return value_segments(*_tables(spark, root, "diner_sales", "diner_menu"))


# -- churn risk ---------------------------------------------------------------

CHURN_FACTOR = 3


def churn_risk(sales: DataFrame, members: DataFrame, factor: int = CHURN_FACTOR) -> DataFrame:
    """Members whose time since their last visit is well beyond their usual gap.

    Visits are distinct dated purchase days, so a member has at most one row
    per calendar day and the per-member window below is bounded by the date
    range, not by how much they buy.  For members with at least two visit
    days: usual_gap_days is the mean gap between consecutive visits (last
    minus first over gaps), longest_gap_days the largest gap,
    days_since_last_visit counts to the latest visit day in the data, and
    at_risk flags a wait longer than ``factor`` usual gaps.
    """
    visits = (sales.where(F.col("order_date").isNotNull())
              .select("customer_id", "order_date").distinct()
              .join(earliest_join_dates(members), "customer_id", "inner"))
    latest = sales.agg(F.max("order_date").alias("_latest"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = visits.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(w)))
    per_member = gaps.groupBy("customer_id", "join_date").agg(
        F.count(F.lit(1)).alias("visits"), F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"), F.max("_gap").alias("longest_gap_days"))
    usual = F.datediff("_last", "_first") / (F.col("visits") - 1)
    since = F.datediff("_latest", "_last")
    return (per_member.where(F.col("visits") >= 2).crossJoin(F.broadcast(latest))
            .select("customer_id", "join_date", "visits", usual.alias("usual_gap_days"),
                    "longest_gap_days", since.alias("days_since_last_visit"),
                    (since > usual * factor).alias("at_risk")))


CHURN_RISK_SQL = """
WITH j AS (SELECT customer_id, MIN(join_date) AS join_date FROM diner_members
           WHERE join_date IS NOT NULL GROUP BY customer_id),
v AS (SELECT DISTINCT s.customer_id, s.order_date, j.join_date FROM diner_sales s
      JOIN j ON s.customer_id = j.customer_id WHERE s.order_date IS NOT NULL),
g AS (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM v),
p AS (SELECT customer_id, join_date, COUNT(*) AS visits, MIN(order_date) AS first_day,
             MAX(order_date) AS last_day, MAX(gap) AS longest FROM g GROUP BY customer_id, join_date),
l AS (SELECT MAX(order_date) AS latest FROM diner_sales)
SELECT customer_id, join_date, CAST(visits AS BIGINT) AS visits,
       CAST(last_day - first_day AS DOUBLE) / (visits - 1) AS usual_gap_days,
       CAST(longest AS INTEGER) AS longest_gap_days,
       CAST(latest - last_day AS INTEGER) AS days_since_last_visit,
       (latest - last_day) > 3 * (CAST(last_day - first_day AS DOUBLE) / (visits - 1)) AS at_risk
FROM p, l WHERE visits >= 2
"""


def churn_risk_job(spark: SparkSession, root: str) -> DataFrame:
    return churn_risk(*_tables(spark, root, "diner_sales", "diner_members"))
