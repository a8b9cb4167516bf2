"""Declared raw schemas of the ten source tables and their readers.

Tables are Parquet files named ``<table>.parquet`` under a root folder.
Reading with the declared schema (rather than the file's own) pins column
types, so a file written with a different physical type fails loudly
instead of silently changing results downstream.  Every column is nullable;
rows are never de-duplicated on load because repeated rows are real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "diner_menu": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.IntegerType()),
    ]),
    "diner_sales": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
    ]),
    "diner_members": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("join_date", T.DateType()),
    ]),
    "runners": T.StructType([
        T.StructField("runner_id", T.LongType()),
        T.StructField("registration_date", T.DateType()),
    ]),
    "customer_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("pizza_id", T.LongType()),
        T.StructField("exclusions", T.StringType()),
        T.StructField("extras", T.StringType()),
        T.StructField("order_time", T.TimestampNTZType()),
    ]),
    "runner_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("runner_id", T.LongType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("distance", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("cancellation", T.StringType()),
    ]),
    "runner_assignments": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("runner_id", T.LongType()),
        T.StructField("assigned_at", T.TimestampNTZType()),
    ]),
    "pizza_names": T.StructType([
        T.StructField("pizza_id", T.LongType()),
        T.StructField("pizza_name", T.StringType()),
    ]),
    "pizza_recipes": T.StructType([
        T.StructField("pizza_id", T.LongType()),
        T.StructField("toppings", T.StringType()),
    ]),
    "pizza_toppings": T.StructType([
        T.StructField("topping_id", T.LongType()),
        T.StructField("topping_name", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``, a file or a folder, with the table's declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table under ``root`` as a stream.

    Picks up every new file ``<name>*.parquet`` and every new part file of folders
    with such names; streams need the declared schema anyway.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")
