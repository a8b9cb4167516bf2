"""From raw documents to packed training windows, stage by stage.

Every stage's result is stored, so a failed run's finished stages can be
inspected and no later stage repeats an earlier one's work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tavola.llm import stages
from tavola.sources.store import shared_root

STAGES = [
    ("quality classifier", stages.keep_acceptable),
    ("near duplicates", stages.keep_distinct),
    ("benchmark decontamination", stages.keep_uncontaminated),
    ("secret scan", stages.without_secrets),
    ("packing", stages.packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``<root>/documents.parquet``; returns what the last one stored."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
