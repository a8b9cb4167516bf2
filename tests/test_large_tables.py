"""Plans that keep tasks small on large tables, shown on few made-up rows with small limits."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tavola.operators import relational
from tavola.plans import couriers, ledger, loyalty, models, orders, trends
from tavola.sources.tables import RAW_SCHEMAS


@pytest.fixture
def shuffled(spark):
    """Joins are shuffled as those of large tables, and parts stay as they are."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "3000", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        spark.conf.set(key, value)


def tables(spark):
    pizzas = [(i, i % 50, 1, "1" if i % 4 == 0 else None, "null" if i % 3 else "2, 1", None) for i in range(2000)]
    runs = [(i, i % 7, "2021-01-01 10:00:00", "5km", "10 minutes", None) for i in range(2000)]
    rows = {"customer_orders": pizzas, "runner_orders": runs, "pizza_names": [(1, "Plain")],
            "pizza_toppings": [(1, "Basil"), (2, "Olives")], "pizza_recipes": [(1, "1, 2")], "runners": [(1, None)]}
    return {name: spark.createDataFrame(given, RAW_SCHEMAS[name]) for name, given in rows.items()}


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("query", [
    lambda t: orders.max_items_fixed(t["customer_orders"], t["runner_orders"]),
    lambda t: couriers.runner_hourly_load(t["runner_orders"]),
    lambda t: couriers.prep_by_size_fixed(t["customer_orders"], t["runner_orders"]),
    lambda t: couriers.customer_distance_fixed(t["customer_orders"], t["runner_orders"]),
    lambda t: trends.cancellation_losses(t["customer_orders"], t["pizza_names"], t["runner_orders"]),
    lambda t: models.order_features(t["customer_orders"], t["runner_orders"]),
])
def test_tasks_grow_in_number_with_orders(shuffled, monkeypatch, capsys, query):
    monkeypatch.setattr(relational, "ROWS_A_TASK", 50)
    assert re.search(r"hashpartitioning\(order_id#\d+L?, 40\)", plan(query(tables(shuffled)), capsys))


def test_few_broken_values_leave_rows_in_place(shuffled, capsys):
    t = tables(shuffled)
    broken = ledger.broken_rows(t["runner_orders"], "order_id", t["customer_orders"].where("order_id > 0"), "order_id", False)
    assert "SortMergeJoin" not in plan(broken, capsys) and broken.count() == 1


def test_sales_meet_join_dates_unsorted(shuffled, monkeypatch, capsys):
    monkeypatch.setattr(relational, "ROWS_A_TASK", 50)
    day = dt.date(2021, 1, 1)
    rows = {"diner_sales": [(str(i % 90), day + dt.timedelta(i % 30), 1) for i in range(2000)],
            "diner_menu": [(1, "curry", 15)], "diner_members": [(str(i), day + dt.timedelta(9)) for i in range(90)]}
    sales, menu, members = (shuffled.createDataFrame(rows[name], RAW_SCHEMAS[name]) for name in rows)
    given = sales, F.broadcast(menu), members
    for found in (loyalty.member_conversion(*given), loyalty.last_before_join(*given), loyalty.first_after_join(*given),
                  loyalty.member_rank(loyalty.member_flag(*given))):
        shown = plan(found, capsys)
        assert "SortMergeJoin" not in shown and shown.count("ShuffledHashJoin") == 1
        assert re.search(r"hashpartitioning\(customer_id#\d+, 40\), REPARTITION_BY_NUM", shown)


def test_history_over_days_is_dealt_by_customer(shuffled, monkeypatch, capsys):
    monkeypatch.setattr(relational, "ROWS_A_TASK", 50)
    t = tables(shuffled)
    shown = plan(models.order_features(t["customer_orders"], t["runner_orders"]), capsys)
    assert re.search(r"hashpartitioning\(customer_id#\d+L?, 40\), REPARTITION_BY_NUM", shown)


def test_units_are_taken_off_once(shuffled, capsys):
    shown = plan(couriers.typed(tables(shuffled)["runner_orders"]), capsys)
    assert shown.count("regexp_replace(") == 2
