"""Receipts, points statements and invented pizzas: equal to their SQL, and right on rows worked out by hand."""

import datetime as dt

import pytest

from tavola.plans import kitchen
from tavola.sources.tables import RAW_SCHEMAS

T, D = dt.datetime, dt.date


def table(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def test_custom_pizzas(spark):
    toppings = table(spark, "pizza_toppings", [(i, f"t{i}") for i in (1, 2, 3, 10)])
    recipes = table(spark, "pizza_recipes", [(1, "1, 2"), (2, "1,2,3,99"), (3, None)])
    co = [(1, 8, 1, None, "10", None), (2, 9, 1, "", " 10 ,10", None), (3, 9, 2, "3", "10", None), (4, None, 3, "1", "10,1,2", None),
          (5, 9, 1, None, "3", None), (6, 9, 1, "1,2", None, None), (7, 9, 1, "1", "1", None), (8, 9, 7, None, "1", None), (9, 9, 1, "1", "77", None)]
    got = kitchen.custom_pizzas(table(spark, "customer_orders", co), recipes, toppings)
    assert [tuple(r) for r in got.collect()] == [("1, 2, 10", 4, 2), ("2", 1, 1)]
