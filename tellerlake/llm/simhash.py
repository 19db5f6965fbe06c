"""SimHash near-duplicate detection, using exact search over a Gray-order hierarchical index.

Distinct fingerprints are sorted by Gray rank and partitioned into equal-sized cells, so a large
cluster of near duplicates is spread over many cells. The bits common to each cell's members form
the upper levels of the index, which route each fingerprint to the few later cells that could
contain a match. Each cell then builds and searches the lower levels over its own members.

Two fingerprints within the Hamming distance threshold are within half of it in at least one 32-bit
half. Each half therefore has an index that sorts on it first and prunes with the halved threshold.

Null or blank text has fingerprint 0 and is matched like any other. Null ids are ignored when
finding the smallest id in a group.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_and,
    bit_or,
    col,
    expr,
    posexplode,
    shiftrightunsigned,
    spark_partition_id,
    struct,
)

from tellerlake.llm.rows import (
    document_key,
    keyed,
    with_component_ids,
    with_component_groups,
)
from tellerlake.llm.tasks import gray_index
from tellerlake.llm.tasks.fingerprints import fingerprints
from tellerlake.operators.frames import earliest_per_key
from tellerlake.runtime import materialize, rows_per_task

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Caps the upper index (24 bytes per cell) sent to every task. Past this limit, cells get larger.
_MAX_CELLS = 2**18


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles after ASCII lowercasing."""
    return arrow_udf(lambda texts: fingerprints(texts, shingle_words), "bigint")(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's min id)."""
    grouped = _group_near_duplicates(docs, shingle_words, max_distance)
    return with_component_ids(
        grouped.select("key.doc_id", "fingerprint", "group"), "doc_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group: the one with the smallest id.

    Representatives are selected using keys only, so the text passes through a single join. Only
    representatives with exact duplicates (same id and text) need an extra deduplication step.
    """
    representatives = materialize(
        _select_representatives(
            _group_near_duplicates(docs, shingle_words, max_distance)
        ),
        "keepers",
    )
    unique_keys = representatives.filter("count = 1")
    duplicate_keys = representatives.filter("count > 1")
    deduplicated = keyed(docs).join(unique_keys, "key", "semi")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            earliest_per_key(
                keyed(docs).join(duplicate_keys, "key", "semi"), "key", by="key"
            )
        )
    return deduplicated.select("doc.*")


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all near-duplicate pairs."""
    cells = materialize(_assign_cells(fingerprints_df), "gray-cells")
    gray_code = col("rank").bitwiseXOR(shiftrightunsigned("rank", 1))
    cell_masks = (
        cells.groupBy("cell").agg(bit_and(gray_code), bit_or(gray_code)).collect()
    )
    upper_index = np.array(sorted(cell_masks), np.int64).reshape(-1, 3)
    route = partial(gray_index.route, upper=upper_index, max_distance=max_distance)
    return (
        cells.mapInArrow(route, "cell bigint, is_visit boolean, ranks array<bigint>")
        .repartition("cell")
        .sortWithinPartitions("cell", "is_visit")
        .mapInArrow(
            partial(gray_index.link, max_distance=max_distance), "a bigint, b bigint"
        )
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints_df = docs.select(
        document_key(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    return with_component_groups(
        fingerprints_df, "fingerprint", link_fingerprints(fingerprints_df, max_distance)
    )


def _select_representatives(grouped: DataFrame) -> DataFrame:
    """Return each group's smallest ``key`` (null ids last) and that key's row ``count``."""
    representative = F.min(struct(col("key.doc_id").isNull(), "key", "count")).alias(
        "first"
    )
    key_counts = grouped.groupBy("group", "key").count()
    return (
        key_counts.groupBy("group")
        .agg(representative)
        .select("first.key", "first.count")
    )


def _assign_cells(fingerprints_df: DataFrame) -> DataFrame:
    """Assign each distinct fingerprint a Gray ``rank`` and ``cell``; odd cells swap the halves."""
    spark = fingerprints_df.sparkSession
    target_partitions = max(
        2 * fingerprints_df.count() // rows_per_task(spark),
        spark.sparkContext.defaultParallelism,
    )
    swapped = expr("shiftleft(fingerprint, 32) | shiftrightunsigned(fingerprint, 32)")
    rank_expr = "aggregate(array(1, 2, 4, 8, 16, 32), code, (x, by) -> x ^ shiftrightunsigned(x, by))"
    return (
        fingerprints_df.select("fingerprint")
        .distinct()
        .select(posexplode(array("fingerprint", swapped)).alias("half", "code"))
        .select("half", expr(rank_expr).alias("rank"))
        .repartitionByRange(min(target_partitions, _MAX_CELLS), "half", "rank")
        .select((2 * spark_partition_id() + col("half")).alias("cell"), "rank")
    )
