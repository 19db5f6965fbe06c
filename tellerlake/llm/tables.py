"""Readers for the corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.llm.rows import is_held_out
from tellerlake.operators.frames import ensure_parallelism
from tellerlake.sources.tables import table_path

# One fold of the labels is held out from training to evaluate the classifier.
QUALITY_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return ensure_parallelism(spark.read.parquet(table_path(data_dir, table_name)))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels")).filter(
        ~is_held_out(QUALITY_FOLDS)
    )
