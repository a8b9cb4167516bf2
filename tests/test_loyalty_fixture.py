"""Loyalty jobs on a hand-worked fixture: three customers, three dishes.

Customer 1 joins on Thursday 2022-01-06, customer 2 on Monday 2022-01-10,
customer 3 never joins.  Expected values were worked out by hand.
"""

import datetime as dt

import pytest

from tavola.plans import loyalty as L
from tavola.sources.tables import RAW_SCHEMAS

D = dt.date


@pytest.fixture(scope="module")
def tables(spark):
    menu = spark.createDataFrame([(1, "sushi", 8), (2, "udon", 11), (3, "gyoza", 6)],
                                 RAW_SCHEMAS["diner_menu"])
    members = spark.createDataFrame([("1", D(2022, 1, 6)), ("2", D(2022, 1, 10))],
                                    RAW_SCHEMAS["diner_members"])
    sales = spark.createDataFrame([
        ("1", D(2022, 1, 2), 2), ("1", D(2022, 1, 4), 3), ("1", D(2022, 1, 6), 2),
        ("1", D(2022, 1, 6), 3), ("1", D(2022, 1, 10), 2), ("1", D(2022, 2, 1), 1),
        ("2", D(2022, 1, 3), 1), ("2", D(2022, 1, 12), 2),
        ("3", D(2022, 1, 5), 3), ("3", D(2022, 1, 5), 2),
    ], RAW_SCHEMAS["diner_sales"])
    return sales, menu, members


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_spend_visits_and_items(tables):
    sales, menu, members = tables
    assert rows(L.total_spend(sales, menu)) == [("1", 53), ("2", 19), ("3", 17)]
    assert rows(L.visit_days(sales)) == [("1", "6 days"), ("2", "2 days"), ("3", "2 days")]
    assert rows(L.visit_days_fixed(sales)) == [("1", 5), ("2", 2), ("3", 1)]
    assert rows(L.first_item(sales, menu)) == [("1", "gyoza"), ("2", "sushi"), ("3", "gyoza")]
    assert rows(L.first_item_fixed(sales, menu)) == [
        ("1", "udon"), ("2", "sushi"), ("3", "gyoza"), ("3", "udon")]
    assert rows(L.top_item(sales, menu)) == [("udon", 5)]
    assert rows(L.favorite_item(sales, menu)) == [("1", 3, "udon"), ("2", 1, "sushi"), ("3", 1, "gyoza")]


def test_membership_answers(tables):
    sales, menu, members = tables
    assert rows(L.first_after_join(sales, menu, members)) == [("1", "gyoza"), ("1", "udon"), ("2", "udon")]
    assert rows(L.last_before_join(sales, menu, members)) == [
        ("1", D(2022, 1, 4), "udon", D(2022, 1, 6)), ("2", D(2022, 1, 3), "sushi", D(2022, 1, 10))]
    assert rows(L.last_before_join_fixed(sales, menu, members)) == [
        ("1", D(2022, 1, 4), "gyoza", D(2022, 1, 6)), ("2", D(2022, 1, 3), "sushi", D(2022, 1, 10))]
    assert rows(L.spend_before_join(sales, menu, members)) == [("1", 2, "17 $"), ("2", 1, "8 $")]


def test_points(tables):
    sales, menu, members = tables
    assert rows(L.points(sales, menu)) == [("1", 610), ("2", 270), ("3", 170)]
    assert rows(L.join_week_points(sales, menu, members)) == [("1", 700), ("2", 300)]
    assert rows(L.join_week_points_fixed(sales, menu, members, cutoff=D(2022, 1, 31))) == [
        ("1", 730), ("2", 380)]


def test_member_flag_and_rank(tables):
    sales, menu, members = tables
    ranked = L.member_rank(L.member_flag(sales, menu, members))
    got = sorted((r.customer_id, r.order_date, r.product_name, r.member, r.rankings)
                 for r in ranked.collect())
    assert got == [
        ("1", D(2022, 1, 2), "udon", "N", None), ("1", D(2022, 1, 4), "gyoza", "N", None),
        ("1", D(2022, 1, 6), "gyoza", "Y", 1), ("1", D(2022, 1, 6), "udon", "Y", 1),
        ("1", D(2022, 1, 10), "udon", "Y", 3), ("1", D(2022, 2, 1), "sushi", "Y", 4),
        ("2", D(2022, 1, 3), "sushi", "N", None), ("2", D(2022, 1, 12), "udon", "Y", 1)]


def test_odd_rows(spark, tables):
    """Unknown products drop out; a null date counts as a member purchase and
    ranks first; a second, later join date is ignored; names compare exactly."""
    sales, menu, members = tables
    more_menu = menu.unionByName(spark.createDataFrame(
        [(4, "Sushi ", 10), (5, None, 3)], RAW_SCHEMAS["diner_menu"]))
    more_members = members.unionByName(spark.createDataFrame(
        [("2", D(2022, 3, 1)), ("4", None)], RAW_SCHEMAS["diner_members"]))
    more_sales = sales.unionByName(spark.createDataFrame(
        [("2", None, 4), ("2", D(2022, 1, 20), 99), ("4", D(2022, 1, 1), 5), ("2", None, None)],
        RAW_SCHEMAS["diner_sales"]))
    assert dict(rows(L.points(more_sales, more_menu)))["2"] == 270 + 200
    assert dict(rows(L.points(more_sales, more_menu)))["4"] == 30
    ranked = L.member_rank(L.member_flag(more_sales, more_menu, more_members))
    two = sorted(((r.order_date or D(1, 1, 1)), r.rankings) for r in ranked.collect()
                 if r.customer_id == "2")
    assert two == [(D(1, 1, 1), 1), (D(2022, 1, 3), None), (D(2022, 1, 12), 2)]
    assert "4" not in dict(rows(L.member_flag(more_sales, more_menu, more_members)
                               .select("customer_id", "member")))
