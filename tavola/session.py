"""Session settings the jobs assume.

Jobs never create a session themselves; callers pass one in.  ``configure``
applies the few settings the results depend on (a fixed session time zone,
ANSI casts) and the adaptive-execution settings that keep skewed keys from
landing in one task.  ``local_session`` builds a session for scripts and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on.  The time zone only matters where Spark turns
# a zone-less timestamp into a zoned one; pinning it keeps results stable.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SESSION_SETTINGS`` to a running session and return it."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "tavola") -> SparkSession:
    """A local session for scripts and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
