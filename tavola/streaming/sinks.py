"""Idempotent table writes for ``foreachBatch`` sinks.

A micro-batch may run twice (a failure after writing, before the
checkpoint commit).  Writes here therefore overwrite whole partitions that
are fully determined by the batch, so a replay rewrites the same files
instead of appending them again.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tavola.sources.store import shared_root

STREAMS_FOLDER = "tavola_streams"


def stream_folder(spark: SparkSession, job: str, source: str, base: str | None = None) -> str:
    """A folder for one job fed from ``source``: its checkpoint and tables.

    The folder is named after the source, so rerunning the job on the same
    source resumes from its checkpoint instead of starting over.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{(base or shared_root(spark) + '/' + STREAMS_FOLDER).rstrip('/')}/{job}/{digest}"


def start(df: DataFrame, checkpoint: str, available_now: bool, **sink) -> StreamingQuery:
    """Start writing a stream to the Parquet table at ``path``, or to a function ``foreach_batch``."""
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    if "foreach_batch" in sink:
        return writer.foreachBatch(sink["foreach_batch"]).start()
    return writer.format("parquet").option("path", sink["path"]).outputMode("append").start()


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException:
        return None
