"""Delivery jobs on the fourteen-pizza seed of the delivery business.

These rows are the original small sample the delivery reports were written
against; every expected value below was worked out by hand.
"""

import datetime as dt

import pytest

from tavola.plans import couriers, orders
from tavola.sources.tables import RAW_SCHEMAS

T = dt.datetime


@pytest.fixture(scope="module")
def seed(spark):
    runners = spark.createDataFrame(
        [(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 3)), (3, dt.date(2021, 1, 8)),
         (4, dt.date(2021, 1, 15))], RAW_SCHEMAS["runners"])
    co = spark.createDataFrame([
        (1, 101, 1, "", "", T(2020, 1, 1, 18, 5, 2)),
        (2, 101, 1, "", "", T(2020, 1, 1, 19, 0, 52)),
        (3, 102, 1, "", "", T(2020, 1, 2, 23, 51, 23)),
        (3, 102, 2, "", None, T(2020, 1, 2, 23, 51, 23)),
        (4, 103, 1, "4", "", T(2020, 1, 4, 13, 23, 46)),
        (4, 103, 1, "4", "", T(2020, 1, 4, 13, 23, 46)),
        (4, 103, 2, "4", "", T(2020, 1, 4, 13, 23, 46)),
        (5, 104, 1, "null", "1", T(2020, 1, 8, 21, 0, 29)),
        (6, 101, 2, "null", "null", T(2020, 1, 8, 21, 3, 13)),
        (7, 105, 2, "null", "1", T(2020, 1, 8, 21, 20, 29)),
        (8, 102, 1, "null", "null", T(2020, 1, 9, 23, 54, 33)),
        (9, 103, 1, "4", "1, 5", T(2020, 1, 10, 11, 22, 59)),
        (10, 104, 1, "null", "null", T(2020, 1, 11, 18, 34, 49)),
        (10, 104, 1, "2, 6", "1, 4", T(2020, 1, 11, 18, 34, 49)),
    ], RAW_SCHEMAS["customer_orders"])
    ro = spark.createDataFrame([
        (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
        (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
        (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
        (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
        (5, 3, "2020-01-08 21:10:57", "10", "15", None),
        (6, 3, "null", "null", "null", "Restaurant Cancellation"),
        (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
        (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
        (9, 2, "null", "null", "null", "Customer Cancellation"),
        (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
    ], RAW_SCHEMAS["runner_orders"])
    pn = spark.createDataFrame([(1, "Meatlovers"), (2, "Vegetarian")], RAW_SCHEMAS["pizza_names"])
    pr = spark.createDataFrame([(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")],
                               RAW_SCHEMAS["pizza_recipes"])
    names = ["Bacon", "BBQ Sauce", "Beef", "Cheese", "Chicken", "Mushrooms", "Onions", "Pepperoni",
             "Peppers", "Salami", "Tomatoes", "Tomato Sauce"]
    pt = spark.createDataFrame(list(enumerate(names, start=1)), RAW_SCHEMAS["pizza_toppings"])
    return dict(runners=runners, co=co, ro=ro, pn=pn, pr=pr, pt=pt)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def one(df):
    return df.first()[0]


def test_order_metrics(seed):
    co, ro, pn = seed["co"], seed["ro"], seed["pn"]
    assert one(orders.item_count(co)) == 14
    assert one(orders.unique_customers(co)) == 5
    assert one(orders.unique_orders(co)) == 10
    assert one(orders.successful(ro)) == 3
    assert rows(orders.successful_by_runner(ro)) == [(1, 4), (2, 3), (3, 1)]
    assert rows(orders.delivered_by_type(co, pn, ro)) == [(2, "Vegetarian"), (4, "Meatlovers")]
    assert rows(orders.delivered_by_type_fixed(co, pn, ro)) == [(3, "Vegetarian"), (9, "Meatlovers")]
    assert rows(orders.by_customer_type(co, pn)) == [
        (101, "Meatlovers", 2), (101, "Vegetarian", 1), (102, "Meatlovers", 2), (102, "Vegetarian", 1),
        (103, "Meatlovers", 3), (103, "Vegetarian", 1), (104, "Meatlovers", 3), (105, "Vegetarian", 1)]
    assert one(orders.max_items(co, pn)) == 3 and one(orders.max_items_fixed(co, ro)) == 3
    assert rows(orders.change_counts(co, ro)) == [(102, 2, 2), (103, 3, None), (104, 1, None)]
    assert rows(orders.change_counts_fixed(co, ro)) == [
        (101, 0, 2), (102, 0, 3), (103, 3, 0), (104, 2, 1), (105, 1, 0)]
    assert one(orders.both_changes(co, ro)) == 0 and one(orders.both_changes_fixed(co, ro)) == 1
    assert [tuple(r) for r in orders.by_hour(co).collect()] == [
        (1, 11), (3, 13), (3, 18), (1, 19), (3, 21), (3, 23)]
    assert [tuple(r) for r in orders.by_weekday(co).collect()] == [(5, 4), (3, 5), (1, 6), (5, 7)]


def test_courier_metrics(seed):
    co, ro = seed["co"], seed["ro"]
    assert rows(couriers.weekly_signups(seed["runners"])) == [(1, 1), (2, 2), (3, 1)]
    assert rows(couriers.weekly_signups_fixed(seed["runners"])) == [(1, 2), (2, 1), (3, 1)]
    assert rows(couriers.pickup_minutes(co, ro)) == [(1, 15), (2, 24), (3, 10)]
    assert rows(couriers.pickup_minutes_fixed(co, ro)) == [(1, 14.25), (2, 20.33), (3, 10.0)]
    assert rows(couriers.prep_by_size(co, ro)) == [(10, 4), (16, 2), (21, 3), (30, 3), (None, 2)]
    assert rows(couriers.prep_by_size_fixed(co, ro)) == [(1, 5, 12.2), (2, 2, 18.5), (3, 1, 30.0)]
    assert rows(couriers.customer_distance(co, ro)) == [
        (10.0, 104), (16.73, 102), (20.0, 101), (23.4, 103), (25.0, 105)]
    assert rows(couriers.customer_distance_fixed(co, ro)) == [
        (101, 20.0), (102, 18.4), (103, 23.4), (104, 10.0), (105, 25.0)]
    assert one(couriers.duration_range(ro)) == 30
    speeds = [r[0] for r in couriers.speed(ro).collect()]
    assert len(speeds) == 10 and speeds.count(None) == 2 and max(s for s in speeds if s) == 0.026
    fixed = [r[2] for r in couriers.speed_fixed(ro).collect()]
    assert len(fixed) == 8 and max(fixed) == 93.6
    assert rows(couriers.success_rate(ro)) == [
        (1, 89, "48.370000000000%"), (2, 80, "43.480000000000%"), (3, 15, "8.150000000000%")]
    assert rows(couriers.success_rate_fixed(ro)) == [(1, 100.0), (2, 75.0), (3, 50.0)]
