"""Stages that turn raw documents into packed training windows.

Each takes the session, the documents its predecessor kept and the folder of the
other tables.  All but the last return the documents' own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm import decontamination, ngram_join, packing, quality, secrets


def keep_acceptable(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without documents that the quality classifier rejects."""
    return quality.drop_rejected(docs, spark.read.parquet(f"{root}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """With one document of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without documents that hold too much of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """With every secret in the texts replaced, and ``n_chars`` the new length."""
    ratios = secrets.likelihood_ratios(secrets.corpus_samples(docs))
    return secrets.redact(docs, ratios).withColumn("n_chars", F.char_length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of all documents with their token ids and places in training windows."""
    return packing.pack(docs, packing.default_tokenizer())
