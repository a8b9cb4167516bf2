"""The command-line runner resolves job names and writes results."""

import tempfile

from tavola.__main__ import main, resolve
from tavola.plans import couriers
from tavola.streaming import jobs
from tests.compare import data_dir


def test_resolve_names():
    assert resolve("couriers.speed_fixed_job") is couriers.speed_fixed_job
    assert resolve("streaming.orders_hourly_stream_job") is jobs.orders_hourly_stream_job


def test_writes_result(spark):
    out = tempfile.mkdtemp(prefix="tavola-cli-") + "/speeds"
    main(["couriers.speed_fixed_job", data_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["runner_id", "order_id", "speed_kmh"]
    assert written.count() == couriers.speed_fixed_job(spark, data_dir("sf0.001")).count()
