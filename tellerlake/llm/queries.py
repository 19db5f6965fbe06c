"""Queries that run the corpus jobs with default parameters on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    split,
    when,
)

from tellerlake.llm import sharding, token_files
from tellerlake.llm.decontamination import find_contamination
from tellerlake.llm.embeddings import find_near_duplicate_vectors
from tellerlake.llm.extraction import MainTextExtractor
from tellerlake.llm.language_model import LanguageModel
from tellerlake.llm.packing import pack_separating_near_duplicates
from tellerlake.llm.quality import MIN_QUALITY_SCORE, QualityClassifier
from tellerlake.llm.rows import is_held_out
from tellerlake.llm.simhash import find_near_duplicates
from tellerlake.llm.substrings import find_duplicate_substrings
from tellerlake.llm.tables import QUALITY_FOLDS, read_corpus_table, read_training_labels
from tellerlake.llm.text import normalise_whitespace, count_span_words
from tellerlake.runtime import new_scratch_dir

_LANGUAGE_MODEL_FOLDS = 10


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "key.doc_id",
        "n_words",
        count_span_words(col("spans")).alias("n_hit"),
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and return each document's offset, token count and checksum."""
    output_dir = new_scratch_dir(spark, "token-files")
    token_files.write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir
    )
    tokens_df = token_files.read_token_files(spark, output_dir).withColumn(
        "ids_crc32", crc32("ids")
    )
    index_df = token_files.with_start_offsets(tokens_df.drop("ids"))
    return index_df.select("doc_id", "start", "n_tokens", "ids_crc32")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language model on 90% of the documents and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(_LANGUAGE_MODEL_FOLDS)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.lexicon.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extractor = MainTextExtractor.fit_unlabelled(pages)
    extracted = pages.select("page_id", "url", extractor.extract().alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards balanced by byte size."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", sharding.text_size().alias("size"), checksum.alias("text_crc32")
    )
    return sharding.assign_shards(doc_sizes, size=col("size")).selectExpr(
        *doc_sizes.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier on 80% of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = QualityClassifier.fit(docs, read_training_labels(spark, data_dir)).score()
    held_out = is_held_out(QUALITY_FOLDS)
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, group, and whether it is the representative."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each chunk's position."""
    return pack_separating_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings; return each document's removed word count and remaining-text hash."""
    deduplicated = find_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).withColumns(
        {
            "n_removed": count_span_words(col("spans")),
            "kept": normalise_whitespace(col("text")),
        }
    )
    n_remaining = when(col("kept") == "", 0).otherwise(size(split("kept", " ")))
    return deduplicated.select(
        "doc_id",
        (col("n_removed") + n_remaining).alias("n_words"),
        "n_removed",
        sha2("kept", 256).alias("kept_sha256"),
    )
