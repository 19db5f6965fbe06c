"""Test shard assignment against a pure-Python cumulative sum implementation."""

import zlib
from collections import Counter

from pyspark.sql.functions import lit

from tellerlake.llm.queries import balanced_shards
from tellerlake.llm.sharding import assign_shards, text_size, write_shards
from tests.llm.support import (
    create_dataframe,
    in_order,
    make_edge_case_documents,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def places(sizes: list[int], num_shards: int) -> list[tuple[int, int]]:
    offset = 0
    shard_counts = Counter()
    assignments = []
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        assignments.append((shard, shard_counts[shard]))
        offset, shard_counts[shard] = offset + size, shard_counts[shard] + 1
    return assignments


def test_shards_are_contiguous_and_balanced_within_one_document(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = sorted(stored_rows(sample_dir, "documents", "doc_id", "text"))
    sizes = [len(text.encode()) + 1 for _, text in rows]
    actual = collect_sorted_rows(balanced_shards(session, sample_dir))
    assert actual == [
        (doc_id, size, zlib.crc32(text.encode()), "bytes", *assignment, None)
        for (doc_id, text), size, assignment in zip(rows, sizes, places(sizes, 16))
    ]
    shard_sizes = [
        sum(row[1] for row in actual if row[4] == shard) for shard in range(16)
    ]
    assert all(
        abs(shard_size - sum(sizes) / 16) <= max(sizes) for shard_size in shard_sizes
    )


def test_writes_each_edge_case_document_exactly_once(spark, tmp_path):
    docs = with_conflicting_columns(
        create_dataframe(spark, "documents", make_edge_case_documents())
    )
    write_shards(
        docs.withColumn("shard", lit("old")), str(tmp_path / "shards"), shards=4
    )
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    doc_sizes = in_order(
        (doc_id, len((text or "").encode()) + 1)
        for doc_id, text in make_edge_case_documents()
    )
    expected = [
        (*row, *assignment)
        for row, assignment in zip(doc_sizes, places([n for _, n in doc_sizes], 4))
    ]
    assert (
        collect_sorted_rows(output_df.select("doc_id", text_size(), "shard", "slot"))
        == expected
    )
    assert collect_sorted_rows(output_df.drop("shard", "slot")) == collect_sorted_rows(
        docs
    )


def test_identical_rows_are_distributed_evenly(spark):
    docs = spark.range(800, numPartitions=8).selectExpr(
        "1L AS doc_id", "'same' AS text"
    )
    assignments = collect_sorted_rows(
        assign_shards(docs, shards=4).select("shard", "slot")
    )
    assert assignments == [(shard, slot) for shard in range(4) for slot in range(200)]
