"""Shared helpers for corpus jobs: document keys, sampling, prefix sums and connected components.

Input columns are nested in a single struct to avoid name collisions with internal columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tellerlake.llm.text import remove_spans
from tellerlake.operators.frames import named_struct
from tellerlake.operators.graph import connected_components
from tellerlake.operators.skew import salted_join
from tellerlake.runtime import materialize


def document_key() -> Column:
    """Build a composite key of id and text hash to distinguish rows with duplicate or null ids."""
    return named_struct(
        doc_id=col("doc_id").cast("bigint"), text_hash=xxhash64("text")
    ).alias("key")


def compact_document_key(docs: DataFrame) -> Column:
    """Build a key that is cheaper to shuffle: if non-null ids are unique, their text hash is 0."""
    if docs.groupBy("doc_id").count().dropna().filter("count > 1").isEmpty():
        text_hash = when(col("doc_id").isNull(), xxhash64("text")).otherwise(0)
        return document_key().withField("text_hash", text_hash).alias("key")
    return document_key()


def keyed(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Return each row as a ``key`` and a ``doc`` struct containing all input columns."""
    return docs.select(document_key() if key is None else key, struct("*").alias("doc"))


def remove_document_spans(docs_with_spans: DataFrame, separators: str) -> DataFrame:
    """Remove ``spans`` (null if there are none) from each ``doc`` and restore its original columns.

    If an ``n_chars`` column exists, it is recomputed for modified text. Documents whose words are
    all removed are dropped; documents with nothing to remove are returned unchanged.
    """
    text = col("text")
    is_unchanged = col("spans").isNull()
    # A generator blocks predicate pushdown, so span removal is evaluated only once per row.
    cleaned_text = explode(
        array(remove_spans(col("doc.text"), col("spans"), separators))
    )
    cleaned_docs = docs_with_spans.withColumn("text", cleaned_text).filter(
        is_unchanged | text.rlike(f"[^{separators}]")
    )
    doc = col("doc").withField("text", text)
    if n_chars_type := dict(docs_with_spans.select("doc.*").dtypes).get("n_chars"):
        length = when(is_unchanged, col("doc.n_chars")).otherwise(
            F.length(text).cast(n_chars_type)
        )
        doc = doc.withField("n_chars", length)
    return cleaned_docs.select(doc.alias("doc")).select("doc.*")


def is_held_out(n_folds: int) -> Column:
    """Flag one of ``n_folds`` folds as the holdout set, by CRC-32 of the id. Excludes null ids."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return fold.eqNullSafe(0)


def bounded_sample(df: DataFrame, key_column: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by a hash of ``key_column``; smaller inputs are kept in full."""
    hash_bucket = pmod(xxhash64(key_column), lit(max(df.count(), 1)))
    return (
        df.filter(hash_bucket < 2 * limit).orderBy(hash_bucket, key_column).limit(limit)
    )


def prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], size: Column
) -> DataFrame:
    """Return each ``row`` with its ``size``, ``rows_before``, ``size_before`` and ``total_size``.

    Rows are range-partitioned and materialized so the partitions stay consistent with their
    totals. Only those totals, one per shuffle partition, are processed in a single task. Ties are
    broken by size and then by input partition, which also splits up a heavily skewed sort key.
    """
    sort_key = struct(*order_by, size, spark_partition_id())
    partitioned = materialize(
        df.select(struct("*").alias("row"), size.alias("size"), sort_key.alias("place"))
        .repartitionByRange("place")
        .withColumns(
            {"part": spark_partition_id(), "tie": monotonically_increasing_id()}
        ),
        "ranges",
    )
    global_window = Window.orderBy("part")
    offsets = (
        partitioned.groupBy("part")
        .agg(count("*").alias("rows"), F.sum("size").alias("size"))
        .select(
            "part",
            (F.sum("rows").over(global_window) - col("rows")).alias("earlier_rows"),
            (F.sum("size").over(global_window) - col("size")).alias("earlier_size"),
            F.sum("size").over(Window.partitionBy()).alias("total_size"),
        )
    )
    partition_window = Window.partitionBy("part").orderBy("place", "tie")
    running_size = F.sum("size").over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(broadcast(offsets), "part").select(
        "row",
        "size",
        (col("earlier_rows") + row_number().over(partition_window) - 1).alias(
            "rows_before"
        ),
        (col("earlier_size") + running_size - col("size")).alias("size_before"),
        "total_size",
    )


def with_component_groups(
    df: DataFrame, node_column: str, edges: DataFrame
) -> DataFrame:
    """Add a ``group`` column identifying the connected component of each row's node."""
    components = connected_components(edges).toDF(node_column, "group")
    return salted_join(df, components, node_column, "left").withColumn(
        "group", coalesce("group", node_column)
    )


def with_component_ids(grouped: DataFrame, id_column: str) -> DataFrame:
    """Replace ``group`` with ``component_id``, the smallest id in the group."""
    grouped = materialize(grouped, "groups")
    component_ids = grouped.groupBy("group").agg(F.min(id_column).alias("component_id"))
    return salted_join(grouped, materialize(component_ids, "group-ids"), "group").drop(
        "group"
    )
