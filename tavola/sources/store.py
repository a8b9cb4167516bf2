"""Storing job results in the cluster's shared folder.

Results that later jobs read are written as Parquet under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage on a cluster, so a
lost executor or a restarted driver still finds them).  A stored table is
never overwritten in place: each write goes to a new version folder and the
catalog table is then pointed at it in one metadata step, so readers see the
old version or the new one, never a half-written mix, and a failed write
leaves the old version in use.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES_FOLDER = "tavola_tables"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on storage "
            "every executor can reach before running jobs that store tables")
    return root.rstrip("/")


def new_version_id() -> str:
    """A version name that sorts by creation time and never collides."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def table_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or shared_root(spark) + '/' + TABLES_FOLDER).rstrip('/')}/{name}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to a path nobody reads yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def publish_version(spark: SparkSession, df: DataFrame, name: str,
                    root: str | None = None,
                    partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and switch readers to it.

    The data lands in ``<root>/<name>/<version>``; only after the write job
    has committed is the catalog table ``name`` re-pointed at that folder
    (``ALTER TABLE … SET LOCATION``), a single catalog update.  If the write
    fails the exception propagates before the switch, so readers keep the
    previous version.  Returns the new version read back from storage.
    """
    path = f"{table_folder(spark, name, root)}/{new_version_id()}"
    write_table(df, path, partition_by)
    quoted = _quote(name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {quoted} USING parquet LOCATION '{path}'")
    return spark.read.parquet(path)


def latest_version(spark: SparkSession, name: str) -> DataFrame:
    """The version of table ``name`` that readers currently see."""
    return spark.table(name)
