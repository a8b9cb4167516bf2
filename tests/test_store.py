"""Versioned publishing: readers switch only to complete versions."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tavola.sources.store import latest_version, publish_version


def test_failed_write_keeps_the_old_version(spark):
    root = tempfile.mkdtemp(prefix="tavola-store-")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    publish_version(spark, first, "store_check", root=root)
    assert sorted(map(tuple, latest_version(spark, "store_check").collect())) == [(1, "a"), (2, "b")]

    broken = spark.createDataFrame([(3, "c")], "k int, v string").withColumn(
        "v", F.when(F.col("k") == 3, F.raise_error(F.lit("bad row"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="bad row"):
        publish_version(spark, broken, "store_check", root=root)
    assert sorted(map(tuple, latest_version(spark, "store_check").collect())) == [(1, "a"), (2, "b")]

    second = spark.createDataFrame([(4, "d")], "k int, v string")
    publish_version(spark, second, "store_check", root=root)
    assert [tuple(r) for r in latest_version(spark, "store_check").collect()] == [(4, "d")]
    # Publishing the same rows again gives the same table.
    publish_version(spark, second, "store_check", root=root)
    assert [tuple(r) for r in latest_version(spark, "store_check").collect()] == [(4, "d")]


def test_failed_strict_retype_leaves_the_published_table(spark):
    from tavola.plans import cleaning
    from tavola.sources.tables import RAW_SCHEMAS
    from tests.compare import data_dir

    good = spark.createDataFrame([(1, 1, "2021-01-01 18:15:34", "20km", "32 minutes", None)],
                                 RAW_SCHEMAS["runner_orders"])
    publish_version(spark, cleaning.retype_strict(good), cleaning.STRICT_DELIVERIES_TABLE)
    before = sorted(map(tuple, latest_version(spark, cleaning.STRICT_DELIVERIES_TABLE).collect()))
    # The shipped tables hold values such as '' and 'pending', so this run must fail.
    with pytest.raises(Exception, match="cannot convert"):
        cleaning.retype_strict_job(spark, data_dir("odd"))
    after = sorted(map(tuple, latest_version(spark, cleaning.STRICT_DELIVERIES_TABLE).collect()))
    assert after == before and len(after) == 1
