"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the
``documents`` schema; the last maps each chunk of each remaining document to its sequence position.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tellerlake.llm.decontamination import drop_contaminated
from tellerlake.llm.packing import pack_documents
from tellerlake.llm.quality import QualityClassifier
from tellerlake.llm.simhash import drop_near_duplicates
from tellerlake.llm.substrings import remove_duplicate_substrings
from tellerlake.llm.tables import read_corpus_table, read_training_labels
from tellerlake.runtime import build_session, new_scratch_dir, temporary_scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labels in ``sf_dir`` and drop the documents it rejects."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    return QualityClassifier.fit(
        training_docs, read_training_labels(spark, sf_dir)
    ).keep(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document, and drop documents left empty."""
    return remove_duplicate_substrings(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, using each source at most once per sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to ``<output_dir>/<stage name>`` and read back as the
    next stage's input. ``output_dir`` should be a new directory and defaults to one in shared
    scratch space. A stage's intermediate results are released once its output is written.
    """
    output_dir = output_dir or new_scratch_dir(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        with temporary_scratch(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output)
