"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["diner_menu", "diner_sales", "diner_members", "runners", "customer_orders",
          "runner_orders", "runner_assignments", "pizza_names", "pizza_recipes", "pizza_toppings"]


def data_dir(name: str) -> str:
    """A folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same(df, sql: str, root: str, places: int = 6, ordered_by: list[str] | None = None):
    """The Spark DataFrame ``df`` equals the DuckDB ``sql`` as a multiset of rows."""
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck = duck_rows(sql, root)
    assert list(df.columns) == cols, (df.columns, cols)
    got, want = normalized(spark_rows, places), normalized(duck, places)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{len(spark_rows)} vs {len(duck)} rows; "
                             f"extra {extra}; missing {missing}")
    return spark_rows
