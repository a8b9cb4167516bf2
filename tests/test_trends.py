"""Trends and statements: equal to their SQL, and right on rows worked out by hand."""

import datetime as dt

import pytest

from tavola.plans import trends
from tavola.sources.tables import RAW_SCHEMAS
from tests.compare import assert_same, data_dir

T, D = dt.datetime, dt.date
CASES = [
    (trends.menu_performance_job, trends.MENU_PERFORMANCE_SQL), (trends.cancellation_losses_job, trends.CANCELLATION_LOSSES_SQL),
    (trends.speed_trend_job, trends.SPEED_TREND_SQL), (trends.peak_load_job, trends.PEAK_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder), places=5)


def table(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_peak_load(spark):
    co = [(1, 9, 1, None, None, T(2021, 1, 31, 10, 50)), (2, 9, 1, None, None, T(2021, 1, 31, 10, 55)), (3, 9, 1, None, None, None)]
    ro = [(1, 7, "2021-01-31 11:00:00", "5", "10", None), (2, 7, "2021-01-31 11:05:00", "5", "175 minutes", "null"),
          (3, 7, "2021-01-31 11:10:00", "5", "5", ""), (4, 7, "2021-01-31 11:10:00", "5", "5", "Customer Cancellation")]
    for times in (1, 3):
        got = trends.peak_load(table(spark, "customer_orders", co * times), table(spark, "runner_orders", ro[::-1] * times))
        # Order 1 is back as order 3 leaves; order 2 is back at 14:00 sharp, which doesn't touch that hour.
        assert rows(got) == [(T(2021, 1, 31, 10), 2, 0), (T(2021, 1, 31, 11), 1, 2), (T(2021, 1, 31, 12), 0, 1), (T(2021, 1, 31, 13), 0, 1)]


def test_speed_trend(spark):
    ro = [(1, 7, "2021-01-01 00:00:00", "10km", "60", None), (2, 7, "2022-01-01 00:00:00", "13 km", "60 mins", "null"),
          (3, 8, "2021-01-01 00:00:00", "10", "30", None), (4, 8, "2021-01-01 00:00:00", "10", "0", None), (5, 9, "null", "1", "1", None)]
    assert rows(trends.speed_trend(table(spark, "runner_orders", ro * 2))) == [
        (7, 2, 11.5, pytest.approx(3.0)), (8, 1, 20.0, None)]


def test_menu_performance(spark):
    menu = table(spark, "diner_menu", [(1, "Sushi ", 5), (2, "sushi", 10), (3, "ramen", 15), (4, "water", None), (5, None, 9)])
    sales = [("a", D(2021, 2, 3), 1), ("b", D(2022, 2, 1), 1), ("b", D(2022, 2, 9), 2), ("b", D(2022, 2, 9), 3), ("c", D(2022, 2, 9), 4),
             ("c", D(2022, 3, 9), 4), ("c", None, 1), ("c", D(2022, 3, 9), 5), ("c", D(2022, 3, 9), 6)]
    assert rows(trends.menu_performance(table(spark, "diner_sales", sales), menu)) == sorted([
        (D(2021, 2, 1), "sushi", 1, 5, 100.0, 1, None), (D(2022, 2, 1), "sushi", 2, 15, 50.0, 1, 5), (D(2022, 2, 1), "ramen", 1, 15, 50.0, 1, None),
        (D(2022, 2, 1), "water", 1, 0, 0.0, 3, None), (D(2022, 3, 1), "water", 1, 0, None, 1, None)], key=repr)


def test_cancellation_losses(spark):
    names = table(spark, "pizza_names", [(1, "Meatlovers"), (2, "Vegetarian"), (3, "New")])
    at = T(2021, 5, 9)
    co = [(1, 9, 1, None, None, at), (1, 9, 3, None, None, None), (2, 9, 2, None, None, at), (3, 9, 1, None, None, at), (4, 9, 1, None, None, at)]
    ro = [(1, 7, None, None, None, "Customer Cancellation"), (1, 8, None, None, None, " restaurant cancellation"), (2, 7, None, None, None, "lost"),
          (3, 7, None, None, None, "Customer Cancellation"), (3, 8, None, None, None, "null"), (5, 7, None, None, None, "CUSTOMER")]
    got = trends.cancellation_losses(table(spark, "customer_orders", co), names, table(spark, "runner_orders", ro * 2))
    assert rows(got) == sorted([(D(2021, 5, 1), "restaurant", 1, 2, 12, pytest.approx(100 / 3)), (D(2021, 5, 1), "other", 1, 1, 10, pytest.approx(100 / 3)),
                                (None, "customer", 1, 0, 0, 100.0)], key=repr)
