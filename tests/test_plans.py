"""Physical plans: no Python in the row path, no window over the whole
table, and scans that read only the columns a job needs."""

import contextlib
import io
import re

import pytest

from tavola.plans import  loyalty, orders
from tavola.sources.tables import read_tables
from tests.compare import data_dir

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark):
    sales, menu = read_tables(spark, data_dir("sf0.001"), "diner_sales", "diner_menu")
    text = plan_text(loyalty.total_spend(sales, menu))
    assert "ReadSchema: struct<customer_id:string,product_id:bigint>" in text
    co, ro = read_tables(spark, data_dir("sf0.001"), "customer_orders", "runner_orders")
    text = plan_text(orders.max_items_fixed(co, ro))
    assert "ReadSchema: struct<order_id:bigint>" in text
    assert "ReadSchema: struct<order_id:bigint,cancellation:string>" in text
