"""Cleaning rules on hand-made feed rows, including the odd spellings."""

import datetime as dt

import pytest

from tavola.functions import cleaning as C
from tavola.functions.dates import minutes_crossed, sunday_week
from tavola.plans import cleaning
from tavola.sources.tables import RAW_SCHEMAS
from tests.compare import data_dir


def test_measures(spark):
    values = [("20km", 20.0), ("13.4 km", 13.4), ("5.5 KM", 5.5), ("10", 10.0), ("null", None),
              (None, None), ("", None), ("abc", None), ("1,5", None)]
    df = spark.createDataFrame([(v,) for v, _ in values], "v string")
    assert [r[0] for r in df.select(C.distance_km("v")).collect()] == [e for _, e in values]
    durations = [("40", 40), ("32 minutes", 32), ("10minutes", 10), ("25 mins", 25), ("25mins", 25),
                 ("15 minute", 15), ("12 min", None), ("", None), ("null", None), ("unknown", None),
                 ("n/a", None), ("0", 0), (None, None)]
    df = spark.createDataFrame([(v,) for v, _ in durations], "v string")
    assert [r[0] for r in df.select(C.duration_minutes("v")).collect()] == [e for _, e in durations]


def test_pickup_times(spark):
    df = spark.createDataFrame([("2021-01-01 18:15:34",), ("2021-02-30 10:00:00",), ("null",),
                                ("pending",), ("",), (" 2021-01-01 10:00:00",), (None,)], "v string")
    got = [r[0] for r in df.select(C.read_timestamp("v")).collect()]
    assert got == [dt.datetime(2021, 1, 1, 18, 15, 34), None, None, None, None, None, None]


def test_cancellation_readings(spark):
    raw = ["Restaurant Cancellation", "Customer Cancellation ", "", "null", "NULL ", None,
           "No Cancellation Made", "no cancellation made "]
    df = spark.createDataFrame([(v,) for v in raw], "v string")
    recoded = [r[0] for r in df.select(C.cancellation_as_recoded("v")).collect()]
    assert recoded == ["Restaurant Cancellation", "Customer Cancellation ", "",
                       "No Cancellation Made", "No Cancellation Made", None, None, None]
    fixed = [r[0] for r in df.select(C.cancellation_or_null("v")).collect()]
    assert fixed == ["Restaurant Cancellation", "Customer Cancellation ", None, None, None, None,
                     None, None]
    delivered = [r[0] for r in df.select(C.is_delivered("v")).collect()]
    assert delivered == [False, False, True, True, True, True, True, True]


def test_list_placeholders(spark):
    raw = ["", "null", "NULL", "null ", "   ", None, "4", "2, 6", " 4", "free text"]
    df = spark.createDataFrame([(v,) for v in raw], "v string")
    assert [r[0] for r in df.select(C.list_or_null("v")).collect()] == \
        [None] * 6 + ["4", "2, 6", " 4", "free text"]


def test_week_numbers_and_minutes(spark):
    days = [dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2022, 1, 8), dt.date(2021, 1, 1),
            dt.date(2021, 1, 3), dt.date(2020, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(sunday_week("d")).collect()] == [1, 2, 2, 1, 2, 53]
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 9, 0, 50), dt.datetime(2021, 1, 1, 9, 2, 10)),
                                (dt.datetime(2020, 12, 31, 23, 59, 59), dt.datetime(2021, 1, 1, 0, 0, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(minutes_crossed("a", "b")).collect()] == [2, 1]


def test_strict_retype_fails_and_names_the_column(spark):
    ok = spark.createDataFrame([(1, 1, "2021-01-01 18:15:34", "20km", "32 minutes", None),
                                (2, 1, "null", "null", None, "Customer Cancellation")],
                               RAW_SCHEMAS["runner_orders"])
    assert cleaning.retype_strict(ok).count() == 2
    bad = ok.unionByName(spark.createDataFrame([(3, 2, "2021-01-02 10:00:00", "5", "12 min", "")],
                                               RAW_SCHEMAS["runner_orders"]))
    with pytest.raises(Exception, match="duration"):
        cleaning.retype_strict(bad).collect()


def test_cleaning_is_idempotent_where_promised(spark):
    co = spark.createDataFrame([(1, 101, 1, "null ", "", None), (1, 101, 1, "4", "1, 5", None),
                                (2, None, 2, "NULL", " 2", None)], RAW_SCHEMAS["customer_orders"])
    once = cleaning.clean_orders(co)
    assert sorted(once.collect(), key=repr) == sorted(cleaning.clean_orders(once).collect(), key=repr)
    ro = spark.createDataFrame([(1, 1, "2021-01-01 18:15:34", "20km", "32 minutes", "null"),
                                (2, 1, "null", "null", "null", "Restaurant Cancellation"),
                                (3, 2, "", "", "", "No Cancellation Made")], RAW_SCHEMAS["runner_orders"])
    fixed = cleaning.clean_deliveries_fixed(ro)
    again = fixed.select("order_id", C.cancellation_or_null("cancellation").alias("c"))
    assert sorted(map(tuple, again.collect())) == sorted(
        map(tuple, fixed.select("order_id", "cancellation").collect()))


def test_modifier_pairs_counts(spark):
    # made-up pizzas: 2 × 3 tokens, a null list, a trailing comma
    co = spark.createDataFrame([(1, 101, 1, "2, 6", "1, 5,7", None), (1, 101, 1, "2, 6", "1, 5,7", None),
                                (2, 102, 1, "null", "4", None), (3, 103, 2, "4,", None, None)],
                               RAW_SCHEMAS["customer_orders"])
    pairs = cleaning.modifier_pairs(cleaning.clean_orders(co))
    counts = {r[0]: r[1] for r in pairs.groupBy("order_id").count().collect()}
    assert counts == {1: 12, 2: 1, 3: 2}
    assert sorted(r[0] for r in pairs.where("order_id = 3").select("exclusions_value").collect()) == ["", "4"]


def test_time_arithmetic_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 14, 1, 59, 50), dt.datetime(2021, 3, 14, 3, 0, 10))],
                               "a timestamp_ntz, b timestamp_ntz")
    exprs = [minutes_crossed("a", "b"), sunday_week("a")]
    results = []
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append(tuple(df.select(*exprs).first()))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results == [(61, 12)] * 3  # 2021-03-14 is a Sunday: week 12 starts


def test_cleaning_laws_on_odd_rows(spark):
    from tavola.sources.tables import read_table

    co = read_table(spark, data_dir("odd"), "customer_orders")
    once = cleaning.clean_orders(co)
    assert once.exceptAll(cleaning.clean_orders(once)).count() == 0
    assert once.count() == co.count()
    ro = read_table(spark, data_dir("odd"), "runner_orders")
    fixed = cleaning.clean_deliveries_fixed(ro)
    again = fixed.withColumn("cancellation", C.cancellation_or_null("cancellation"))
    assert fixed.exceptAll(again).count() == 0 and fixed.count() == ro.count()


READABLE = [("2021-01-01 10:00:00", "5km", "10minutes"), ("NULL", " 13.4 KM", " +7 mins"), (None, "20", "null")]


@pytest.mark.parametrize("column,value", [
    ("pickup_time", "null "), ("pickup_time", ""), ("pickup_time", "2021-02-30 10:00:00"), ("distance", "5km km"),
    ("distance", "km"), ("distance", "5."), ("distance", "5km\n"), ("duration", "12 min"), ("duration", "3000000000"), (None, None)])
def test_unreadable_values_are_those_the_strict_retype_fails_on(spark, column, value):
    rows = [dict(zip(("pickup_time", "distance", "duration"), r)) for r in READABLE]
    if column:
        rows += [rows[0] | {column: value}] * 2
    ro = spark.createDataFrame([(1, 2, r["pickup_time"], r["distance"], r["duration"], None) for r in rows], RAW_SCHEMAS["runner_orders"])
    found = [tuple(r) for r in cleaning.unreadable_values(ro).collect()]
    if column is None:
        assert found == [] and [r["distance"] for r in cleaning.retype_strict(ro).collect()] == [5.0, 13.4, 20.0]
    else:
        assert found == [(column, value, 2)]
        with pytest.raises(Exception, match=f"runner_orders.{column}: cannot convert"):
            cleaning.retype_strict(ro).collect()


def test_pairs_view_outlives_its_session(spark):
    pairs = cleaning.modifier_pairs_job(spark, data_dir("odd")).count()
    assert spark.newSession().table(cleaning.MODIFIER_PAIRS_VIEW).count() == pairs > 0
