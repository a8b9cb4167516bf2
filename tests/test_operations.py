"""Dispatch, visits, kitchen and ledger jobs: equal to their SQL, and right on rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tavola.plans import dispatch, kitchen, ledger, visits
from tavola.sources.tables import RAW_SCHEMAS, read_tables
from tests.compare import assert_same, data_dir

T, D = dt.datetime, dt.date
CASES = [
    (dispatch.reassignment_report_job, dispatch.REASSIGNMENTS_SQL), (dispatch.monthly_pay_job, dispatch.MONTHLY_PAY_SQL),
    (visits.bought_together_job, visits.BOUGHT_TOGETHER_SQL), (visits.cohort_retention_job, visits.COHORT_RETENTION_SQL),
    (kitchen.ingredient_list_job, kitchen.INGREDIENT_LIST_SQL), (ledger.daily_statement_job, ledger.DAILY_STATEMENT_SQL),
    (ledger.reference_check_job, ledger.REFERENCE_CHECK_SQL), (visits.recommendations_job, visits.RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder), places=4)


def table(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reassignments_and_pay(spark):
    log = [(1, 7, T(2021, 5, 1, 10)), (1, 8, T(2021, 5, 1, 10, 1, 30)), (1, 8, T(2021, 5, 1, 10, 5)), (1, 7, T(2021, 5, 1, 10, 9, 30)),
           (2, 7, T(2021, 5, 1)), (3, None, T(2021, 5, 1)), (3, 9, None), (4, 5, T(2021, 6, 1)), (4, 6, T(2021, 6, 1))]
    ro = [(1, 7, "2021-05-31 23:00:00", "10km", "9", None), (1, 8, "2021-06-01 01:00:00", "12", "9", "null"),
          (2, 7, "null", "null", "null", "Customer Cancellation"), (3, 9, "pending", None, None, ""), (4, 6, "null", "null", "null", "x")]
    ro = table(spark, "runner_orders", ro + ro[:1])
    for order in (log, log[::-1] + log[:2]):
        assignments = table(spark, "runner_assignments", order)
        assert rows(dispatch.reassignments(assignments, ro)) == [
            (1, 1, 7, 8, T(2021, 5, 1, 10, 1, 30), 1.5, 7), (1, 2, 8, 7, T(2021, 5, 1, 10, 9, 30), 8.0, 7), (4, 1, 5, 6, T(2021, 6, 1), 0.0, None)]
        assert rows(dispatch.monthly_pay(ro, assignments)) == [(7, D(2021, 5, 1), 1, 12.0, 3.6), (None, None, 1, 0.0, 0.0)]


def test_visits(spark):
    menu = table(spark, "diner_menu", [(1, "Sushi", 5), (2, "sushi ", 6), (3, "ramen", 7), (4, None, 1), (5, "Curry", 8)])
    day = D(2021, 3, 1)
    sales = [("a", day, 1), ("a", day, 2), ("a", day, 3), ("b", day, 3), ("b", D(2021, 4, 2), 1), ("b", D(2021, 4, 2), 3), ("b", None, 5), ("c", day, 5)]
    for repeated in (sales, sales * 3):
        sold = table(spark, "diner_sales", repeated)
        assert rows(visits.bought_together(sold, menu)) == [("ramen", "sushi", 2, 3, 2, 2 * 4 / 6)]
        members = table(spark, "diner_members", [("a", D(2021, 3, 1)), ("b", D(2021, 3, 5)), ("b", D(2021, 6, 1)), ("x", D(2021, 3, 9)), ("c", None)])
        assert rows(visits.cohort_retention(sold, members)) == [(day, 0, 3, 1, pytest.approx(100 / 3)), (day, 1, 3, 1, pytest.approx(100 / 3))]


def test_recommendations(spark):
    menu = table(spark, "diner_menu", [(i, dish, 5) for i, dish in enumerate(["Sushi", "sushi ", "ramen", "curry", "tea", "udon", None])])
    old, new = D(2021, 3, 1), D(2021, 3, 29)
    sales = [("a", old, 0), ("a", old, 2), ("b", old, 1), ("b", old, 3), ("b", new, 4), ("b", new, 4), ("c", new, 5), ("c", new, 6), ("d", None, 1)]
    got = visits.recommendations(table(spark, "diner_sales", sales), menu)
    suggested = {}
    for kind, customer, _, dish in sorted(map(tuple, got.collect())):
        suggested.setdefault((kind, customer), []).append(dish)
    assert suggested == {("offer", "a"): ["tea", "curry", "udon"], ("offer", "b"): ["ramen", "udon"], ("offer", "c"): ["sushi", "tea", "curry"],
                         ("test", "a"): ["curry"], ("test", "b"): ["ramen"]}


def test_ingredient_list(spark):
    order = [(1, 9, 1, "2", "3, 1,1", None), (1, 9, 1, "2", "3, 1,1", None), (2, 9, 1, None, "", None), (3, 9, 2, "null", "x,3", None),
             (4, 9, 3, "1", "1", None), (5, 9, None, "", "1", None), (6, 9, 2, "", None, None)]
    found = kitchen.ingredient_list(
        table(spark, "customer_orders", order), table(spark, "pizza_names", [(1, "Meatlovers"), (2, "Plain"), (3, None)]),
        table(spark, "pizza_recipes", [(1, "1, 2"), (1, "2,99")]), table(spark, "pizza_toppings", [(1, "Egg"), (2, "Feta"), (3, "Basil")]))
    assert rows(found) == [(1, 1, "Meatlovers: Basil, 3xEgg")] * 2 + [
        (2, 1, "Meatlovers: Egg, Feta"), (3, 2, "Plain: Basil"), (4, 3, None), (5, None, None), (6, 2, "Plain")]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_week(spark, folder):
    orders = read_tables(spark, data_dir(folder), "customer_orders")[0]
    found = kitchen.demand_forecast(orders).orderBy("window_start").collect()
    assert len(found) == 840 and all(r["predicted_pizzas"] >= 0 for r in found)
    assert [r["pizzas"] is None for r in found] == [False] * 672 + [True] * 168
    start = found[0]["window_start"]
    hours = {r[0]: r[1] for r in orders.where("order_time is not null").groupBy(F.window("order_time", "1 hour").start).count().collect()}
    assert all(r["pizzas"] == hours.get(r["window_start"], 0) for r in found[:672])
    week = [hours.get(start + dt.timedelta(hours=h - 168), 0) for h in range(168)]
    error = sum((r["predicted_pizzas"] - r["pizzas"]) ** 2 for r in found[:672])
    assert error <= sum((week[h % 168] - r["pizzas"]) ** 2 for h, r in enumerate(found[:672]))
    # What happens in the tested weeks doesn't change their forecast.
    known = kitchen.demand_forecast(orders.where(F.col("order_time") < F.lit(start)).unionAll(orders.where(
        F.col("order_time") >= F.lit(found[671]["window_start"].replace(hour=0))))).orderBy("window_start").collect()
    assert [r["predicted_pizzas"] for r in known[:672]] == [r["predicted_pizzas"] for r in found[:672]]


def test_forecast_of_few_orders(spark):
    day = T(2021, 5, 1)
    orders = table(spark, "customer_orders", [(1, 1, 1, "", "", day + dt.timedelta(hours=h)) for h in (0, 5, 5, 29)])
    found = rows(kitchen.demand_forecast(orders))
    assert len(found) == 840 and sum(r[2] for r in found[:672]) == 0
    assert [r for r in found[672:] if r[2]] == [
        (T(2021, 5, 8), None, 1.0), (T(2021, 5, 8, 5), None, 2.0), (T(2021, 5, 9, 5), None, 1.0)]


def test_broken_rows_are_set_aside_once_per_reference(spark):
    tables = {name: spark.createDataFrame([], RAW_SCHEMAS[name]) for r in ledger.REFERENCES for name in (r[0], r[2])}
    tables["pizza_names"] = table(spark, "pizza_names", [(1, "x")])
    tables["pizza_toppings"] = table(spark, "pizza_toppings", [(1, "x"), (2, "y")])
    tables["customer_orders"] = table(spark, "customer_orders", [
        (1, 1, 1, "1, 2", "NULL ", None), (2, 1, 3, "1,", "9", None), (2, 1, 3, "1,", "9", None), (3, 1, None, "", "none", None)])
    found = {r[:2]: r[2:] for r in rows(ledger.reference_check(spark, tables))}
    assert len(found) == 8 and found["customer_orders", "pizza_id"] == (3, 2) and found["diner_sales", "product_id"] == (0, 0)
    assert found["customer_orders", "exclusions"] == (3, 2) and found["customer_orders", "extras"] == (3, 3)
    aside = spark.table(ledger.QUARANTINE_TABLE)
    assert aside.count() == 7 and aside.where("column_name = 'extras' and row like '%none%'").count() == 1
