"""Detect benchmark contamination in training documents and remove the matching spans or documents.

Both inputs use the same normalisation: A-Z is lowercased, and every non-alphanumeric ASCII
character is a word separator. Benchmark items are split into sliding windows of ``window`` words
(n-grams); a shorter item forms a single window. The window hashes are broadcast, the corpus is
scanned without a shuffle, and each hash match is verified by comparing the words. Only built-in
Spark functions are used.

A null text in either input has no words. An item with a null id still produces matches, but is
omitted from the reported item ids.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tellerlake.llm.rows import remove_document_spans, document_key, keyed
from tellerlake.llm.text import ascii_lower, covered_spans, words
from tellerlake.operators.frames import union_all
from tellerlake.runtime import materialize

WINDOW_WORDS = 10
BROADCAST_BYTES = 256 * 2**20

# Enumerate the characters: Java regex uses a lookup table for single characters, but checks ranges
# sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_PREFIX_WORDS = 3
_BYTES_PER_HASH = 150
_BYTES_PER_ELEMENT = 16
_BYTES_PER_WINDOW = 80


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's ``key``, ``n_words``, matched ``spans`` and sorted matching ``items``.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``. Rows with the
    same id and text are reported once. Data estimated to exceed ``broadcast_bytes`` is not
    broadcast: matches are then verified with a shuffle join, and if the hashes alone exceed the
    limit, they are split into chunks and the corpus is scanned once per chunk.
    """
    windows = materialize(
        _build_benchmark_windows(benchmark, window), "benchmark-windows"
    )
    num_windows, size_bytes, min_width = _compute_window_stats(windows)
    scan = partial(_scan, docs, opening=min(min_width or 1, _PREFIX_WORDS))
    num_chunks = math.ceil(num_windows * _BYTES_PER_HASH / broadcast_bytes)
    if num_chunks <= 1:
        candidates = scan(windows)
    else:
        chunks = (
            windows.filter(pmod("hash", lit(num_chunks)) == i)
            for i in range(num_chunks)
        )
        candidates = union_all(
            materialize(scan(chunk), "benchmark-hits") for chunk in chunks
        )

    lookup = windows.withColumn("width", size("window"))
    lookup = broadcast(lookup) if (size_bytes or 0) <= broadcast_bytes else lookup
    matches = candidates.join(lookup, ["hash", "window"], "left")
    matched_positions = sequence("position", col("position") + col("width") - 1)
    return matches.groupBy("key").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        covered_spans(flatten(collect_set(matched_positions)), width=1).alias("spans"),
        sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark window, unchanged."""
    return (
        keyed(docs)
        .join(_find_contaminated_docs(docs, benchmark, window), "key", "anti")
        .select("doc.*")
    )


def cut_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated spans from ``docs``, dropping rows that lose all their words."""
    docs_with_spans = keyed(docs).join(
        _find_contaminated_docs(docs, benchmark, window), "key", "left"
    )
    return remove_document_spans(docs_with_spans, _SEPARATORS)


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return the ``key`` and ``spans`` of each contaminated document.

    The result is materialized so Spark knows whether it is small enough to broadcast, which avoids
    shuffling the corpus.
    """
    contaminated = find_contamination(docs, benchmark, window).filter(size("spans") > 0)
    return materialize(contaminated.select("key", "spans"), "contaminated")


def _normalised_words() -> Column:
    return words(ascii_lower(col("text")), _SEPARATORS).alias("words")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct ``window`` with its ``hash`` and the ``items`` that contain it."""
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    return (
        benchmark.select(col("item_id").cast("string"), _normalised_words())
        .filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", col("start"), window).alias("window"))
        .agg(collect_set("item_id").alias("items"))
        .withColumn("hash", xxhash64("window"))
    )


def _compute_window_stats(windows: DataFrame) -> Row:
    """Return the window count, estimated in-memory size in bytes, and minimum width in words."""
    strings = concat("window", "items")
    size_bytes = (
        octet_length(array_join(strings, "")) + size(strings) * _BYTES_PER_ELEMENT
    )
    agg_exprs = count("*"), F.sum(size_bytes + _BYTES_PER_WINDOW), F.min(size("window"))
    return windows.agg(*agg_exprs).first()


def _scan(docs: DataFrame, windows: DataFrame, opening: int) -> DataFrame:
    """Return each corpus ``window`` with a matching ``hash``, and at least one row per document.

    At each position, hashes are computed only for the widths of benchmark windows whose prefix
    (the first ``opening`` words) matches.
    """

    def hash_prefix(col_name: str, start: Column) -> Column:
        return xxhash64(*(get(col_name, start + offset) for offset in range(opening)))

    prefixes = windows.select(hash_prefix("window", lit(0)), size("window")).distinct()
    prefixes = prefixes.toDF("opening", "width")
    hashes = windows.select("hash")
    prefix_matches = hash_prefix("words", col("position")) == col("opening")
    candidate_window = F.slice("words", col("position") + 1, col("width"))
    is_match = col("hash").isNotNull()
    return (
        docs.select(document_key(), _normalised_words())
        .select("*", posexplode_outer("words").alias("position", "word"))
        .join(broadcast(prefixes), prefix_matches, "left")
        .join(broadcast(hashes), xxhash64(candidate_window) == col("hash"), "left")
        .filter((coalesce("position", lit(0)) == 0) | is_match)
        .select(
            "key",
            size("words").alias("n_words"),
            "position",
            # Hash the document key for unmatched rows to avoid skew on a null join key.
            coalesce("hash", xxhash64("key")).alias("hash"),
            when(is_match, candidate_window).alias("window"),
        )
    )
