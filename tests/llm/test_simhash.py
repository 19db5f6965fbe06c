"""Test SimHash grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tellerlake.llm.queries import simhash_groups
from tellerlake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tellerlake.llm.tasks.gray_index import GrayIndex
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_dataframe,
    in_order,
    lower,
    make_edge_case_documents,
    prose,
    compute_component_ids,
    split,
    stored_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_query_plan, collect_sorted_rows


def compute_simhash(text: str | None) -> int:
    words = split(lower(text))
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int = 3
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def grouped(rows: list[tuple]) -> list[tuple]:
    doc_ids = [row[0] for row in rows]
    fingerprints = [compute_simhash(row[1]) for row in rows]
    return in_order(
        zip(
            doc_ids,
            fingerprints,
            compute_component_ids(doc_ids, find_near_duplicate_pairs(fingerprints)),
        )
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = grouped(stored_rows(sample_dir, "documents", "doc_id", "text"))
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]
    assert collect_sorted_rows(simhash_groups(spark, sample_dir)) == expected_hex


def test_edge_case_groups_match_brute_force(spark):
    rows = [*make_edge_case_documents(), (5, prose(909, 60).upper())]
    actual = collect_sorted_rows(
        find_near_duplicates(
            with_conflicting_columns(create_dataframe(spark, "documents", rows))
        )
    )
    assert in_order(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == grouped(rows)


@pytest.mark.parametrize("distance", [3, 4])
def test_connected_components_are_preserved_across_small_partitions(
    spark, small_tasks, distance
):
    rng, fingerprints = Random(distance), {0, 2**63, 2**64 - 1}
    for size in [150, *[6] * 60]:
        cluster = [rng.getrandbits(64)]
        for _ in range(size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            cluster.append(rng.choice(cluster) ^ flip_mask)
        fingerprints.update(cluster)
    fingerprints = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = [
        tuple(map(fingerprints.index, edge))
        for edge in collect_sorted_rows(link_fingerprints(fingerprints_df, distance))
    ]
    expected = compute_component_ids(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert compute_component_ids(fingerprints, edges) == expected


def test_empty_index_returns_no_matches():
    empty = np.zeros(0, np.uint64)
    assert not list(GrayIndex(empty, empty).search(np.ones(3, np.uint64), 3))


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = prose(1, 3_000)
    rows = [
        (7, long_text),
        (3, f"{long_text} tail"),
        (3, f"{long_text} tail"),
        (None, long_text),
        (None, prose(2, 9)),
    ]
    rows += [(9, None), (8, ""), (8, prose(3, 9))]
    docs = with_conflicting_columns(create_dataframe(spark, "documents", rows))
    deduplicated = assert_conflicting_columns_preserved(
        drop_near_duplicates(docs), docs
    )
    expected = [
        (None, prose(2, 9)),
        (3, f"{long_text} tail"),
        (8, ""),
        (8, prose(3, 9)),
    ]
    assert collect_sorted_rows(deduplicated.select(["doc_id", "text"])) == expected


def test_document_text_is_shuffled_only_once(spark, nothing_is_small, tmp_path):
    write_corpus(
        tmp_path, documents=[(doc_id, prose(doc_id % 20, 30)) for doc_id in range(40)]
    )
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", get_query_plan(drop_near_duplicates(docs))
    )
    assert (
        sum(bool(re.search(r"\b(text|doc)#", columns)) for columns in exchange_inputs)
        == 1
    )
