"""Streaming jobs: results equal the batch answer, and a restart with new
files resumes without losing or repeating rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.plans.cleaning import CUSTOMER_ORDERS_CLEAN_SQL, clean_deliveries_fixed
from tavola.sources.tables import RAW_SCHEMAS, read_table
from tavola.streaming import jobs as S
from tavola.streaming import tracking
from tavola.streaming.ranges import RangedTable
from tavola.streaming.sinks import stream_folder
from tests.compare import assert_same, data_dir, duck_rows


def _split_copy(spark, table, target, parts, in_feed_order=False, folder="odd"):
    """Write ``table`` from the odd tables as ``parts`` files.

    In feed order the files are consecutive runs of rows, so lateness is what
    the feed itself carries; otherwise rows are dealt at random, so later
    files carry rows that are arbitrarily late in event time.
    """
    # Read the file as stored: feed order is the order of its rows.
    df = spark.read.schema(RAW_SCHEMAS[table]).parquet(os.path.join(data_dir(folder), f"{table}.parquet"))
    if in_feed_order:
        n = df.count()
        df = df.withColumn("_part", (F.monotonically_increasing_id() * parts / n).cast("int"))
    else:
        df = df.withColumn("_part", (F.rand(7) * parts).cast("int"))
    files = []
    for i in range(parts):
        folder = tempfile.mkdtemp(dir=target)
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(folder)
        src = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        files.append((os.path.join(folder, src), os.path.join(target, f"{table}-{i:03d}.parquet")))
    return files


@pytest.fixture
def source_dir():
    return tempfile.mkdtemp(prefix="tavola-stream-src-")


def _run_in_two_steps(spark, table, source, job, in_feed_order=False, folder="odd"):
    files = _split_copy(spark, table, source, 4, in_feed_order, folder)
    for src, dst in files[:2]:
        os.link(src, dst)
    job(spark, source).collect()
    for src, dst in files[2:]:
        os.link(src, dst)
    first = job(spark, source)
    again = job(spark, source)
    return first, again


def test_ingest_resumes_without_loss_or_repeats(spark, source_dir):
    first, again = _run_in_two_steps(spark, "customer_orders", source_dir, S.orders_stream_ingest_job)
    rows = assert_same(first, CUSTOMER_ORDERS_CLEAN_SQL, data_dir("odd"))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(rows, key=repr)


def test_hourly_windows_count_late_rows(spark, source_dir):
    """The feed holds orders up to three days late; in feed order every one counts."""
    first, again = _run_in_two_steps(spark, "customer_orders", source_dir, S.orders_hourly_stream_job,
                                     in_feed_order=True, folder="sf0.01")
    assert_same(first, S.HOURLY_WINDOWS_SQL, data_dir("sf0.01"))
    assert_same(again, S.HOURLY_WINDOWS_SQL, data_dir("sf0.01"))


def test_hourly_windows_single_batch_on_odd_rows(spark, source_dir):
    os.symlink(os.path.join(data_dir("odd"), "customer_orders.parquet"),
               os.path.join(source_dir, "customer_orders.parquet"))
    assert_same(S.orders_hourly_stream_job(spark, source_dir), S.HOURLY_WINDOWS_SQL, data_dir("odd"))


@pytest.mark.parametrize("job,table", [
    (S.orders_stream_ingest_job, "customer_orders"), (S.orders_hourly_stream_job, "customer_orders"),
    (S.deliveries_upsert_job, "runner_orders"), (S.deliveries_daily_stream_job, "runner_orders")])
def test_reads_folders_of_part_files(spark, source_dir, job, table):
    rows = read_table(spark, data_dir("sf0.001"), table)
    rows.repartition(3).write.parquet(os.path.join(source_dir, f"{table}.parquet"))
    assert job(spark, source_dir).count() > 0


def test_orders_just_under_three_days_late_count(spark, source_dir):
    # Orders made up for this test: the last file's one is 2 days, 23 hours and 35 minutes late.
    for i, times in enumerate([["2022-01-10 10:05:00"], ["2022-01-10 10:59:00"], ["2022-01-07 11:24:00"]]):
        rows = spark.createDataFrame([(i, t) for t in times], "order_id long, t string").selectExpr(
            "order_id", "1L customer_id", "1L pizza_id", "'' exclusions", "'' extras", "t::timestamp_ntz order_time")
        rows.write.parquet(os.path.join(source_dir, f"customer_orders-{i}.parquet"))
        found = S.orders_hourly_stream_job(spark, source_dir)
    assert sorted((r["pizzas"], r["orders"]) for r in found.collect()) == [(1, 1), (2, 2)]


def test_daily_deliveries_never_count_resends_twice(spark, source_dir):
    first, again = _run_in_two_steps(spark, "runner_orders", source_dir, S.deliveries_daily_stream_job)
    assert_same(first, S.DAILY_DELIVERIES_SQL, data_dir("odd"))
    assert_same(again, S.DAILY_DELIVERIES_SQL, data_dir("odd"))


def test_upsert_keeps_one_input_row_per_order(spark, source_dir):
    first, again = _run_in_two_steps(spark, "runner_orders", source_dir, S.deliveries_upsert_job)
    got = [tuple(r) for r in first.collect()]
    ids = [r[0] for r in got]
    assert len(ids) == len(set(ids))
    cleaned = {tuple(r) for r in clean_deliveries_fixed(
        read_table(spark, data_dir("odd"), "runner_orders")).collect()}
    assert set(got) <= cleaned
    _, n = duck_rows("SELECT COUNT(DISTINCT order_id) FROM runner_orders", data_dir("odd"))
    assert len(ids) == n[0][0]
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(got, key=repr)


# -- tables that streams update -----------------------------------------------

def test_upsert_loses_nothing_when_stopped(spark, source_dir, monkeypatch):
    """Stopped before or after any of its writes, a batch leaves the table whole, and a restart completes it."""
    deliveries = [(i, 1, "2021-01-01 10:00:00", "5km", "7", None) for i in range(11)]
    for number, rows in enumerate([deliveries, [(3, 2, "2021-01-01 11:00:00", "6", "8", ""), (20, 2, "null", "null", "null", "x")]]):
        spark.createDataFrame(rows, RAW_SCHEMAS["runner_orders"]).coalesce(1).write.parquet(f"{source_dir}/{number}")
    files = [next(f.path for f in os.scandir(f"{source_dir}/{n}") if f.name.endswith(".parquet")) for n in range(2)]
    feed = tempfile.mkdtemp(dir=source_dir)
    os.link(files[0], f"{feed}/runner_orders-0.parquet")
    assert S.deliveries_upsert_job(spark, feed).count() == 11
    os.link(files[1], f"{feed}/runner_orders-1.parquet")
    table = RangedTable(spark, f"{stream_folder(spark, 'deliveries_upsert', feed)}/table", S.UPSERT_SCHEMA)
    switch = RangedTable._switch

    def stop(*args):
        raise RuntimeError("stopped before the switch")

    def stop_late(*args):
        switch(*args)
        raise RuntimeError("stopped after the switch")

    for way, runners in ((stop, {1: 11}), (stop_late, {1: 10, 2: 2})):
        monkeypatch.setattr(RangedTable, "_switch", way)
        with pytest.raises(Exception, match="stopped"):
            S.deliveries_upsert_job(spark, feed)
        assert {r["runner_id"]: r["count"] for r in table.read().groupBy("runner_id").count().collect()} == runners
    monkeypatch.undo()
    for _ in range(2):
        found = {r["order_id"]: r["runner_id"] for r in S.deliveries_upsert_job(spark, feed).collect()}
        assert found == {i: 1 for i in range(11)} | {3: 2, 20: 2}


@pytest.mark.parametrize("part", ["seen", "windows"])
def test_hourly_counts_stay_right_when_stopped(spark, source_dir, monkeypatch, part):
    """Orders made up for this test; the second file repeats one, a week late, and adds another."""
    switch = RangedTable._switch

    def stop(table, *args):
        switch(table, *args)
        if table.folder.endswith(part):
            raise RuntimeError("stopped")

    for number, ids in enumerate([[1, 2], [2, 3]]):
        rows = spark.createDataFrame([(i,) for i in ids], "order_id long").selectExpr(
            "order_id", "1L customer_id", "1L pizza_id", "'' exclusions", "'' extras",
            "timestamp_ntz'2022-01-10 10:05:00' + make_dt_interval(if(order_id = 1, 7, 0)) order_time")
        rows.write.parquet(f"{source_dir}/customer_orders-{number}.parquet")
        monkeypatch.setattr(RangedTable, "_switch", stop)
        with pytest.raises(Exception, match="stopped"):
            S.orders_hourly_stream_job(spark, source_dir)
        monkeypatch.undo()
        found = S.orders_hourly_stream_job(spark, source_dir)
        assert sorted((r["pizzas"], r["orders"]) for r in found.collect()) == [[(1, 1), (1, 1)], [(1, 1), (3, 2)]][number]


@pytest.mark.parametrize("first", ["customer_orders", "runner_orders"])
def test_tracking_is_the_same_whichever_stream_is_ahead(spark, source_dir, first):
    files = {t: _split_copy(spark, t, source_dir, 3) for t in ("customer_orders", "runner_orders")}
    second = next(t for t in files if t != first)
    feed = tempfile.mkdtemp(dir=source_dir)
    spark.createDataFrame([], RAW_SCHEMAS[second]).write.parquet(f"{feed}/{second}-none.parquet")
    for table, parts in ((first, files[first][:2]), (first, files[first][2:]), (second, files[second])):
        for src, dst in parts:
            os.link(src, os.path.join(feed, os.path.basename(dst)))
        found = tracking.order_tracking_job(spark, feed)
    assert_same(found, tracking.ORDER_STATES_SQL, data_dir("odd"))
    assert_same(tracking.order_tracking_job(spark, feed), tracking.ORDER_STATES_SQL, data_dir("odd"))


def test_small_batches_touch_only_their_ranges(spark, source_dir):
    schema = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("n", T.LongType())])
    table = RangedTable(spark, f"{source_dir}/table", schema, width=10)

    def add(rows):
        return rows.groupBy("order_id").agg(F.sum("n").alias("n"))

    assert table.read().count() == 0
    for batch, ids in enumerate([[1, 11, 21], [], [12, 11], [12, 11]]):
        table.update(spark.createDataFrame([(i, 1) for i in ids], schema), min(batch, 2), add)
    assert table.places() == (2, {0: 0, 1: 2, 2: 0})
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (11, 2), (12, 1), (21, 1)]
