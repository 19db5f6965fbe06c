"""Test substring deduplication against a brute-force index of all sliding windows."""

import re
from itertools import product
from random import Random

import pyarrow as pa
import pytest

from tellerlake.llm.substrings import (
    DIFFERENCE_COVERS,
    find_duplicate_substrings,
    remove_duplicate_substrings,
)
from tellerlake.llm.tasks import anchors
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_dataframe,
    in_order,
    make_edge_case_documents,
    prose,
    split,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def assert_matches_brute_force_dedup(spark, rows: list[tuple], width: int) -> None:
    def enumerate_windows(text: str | None) -> enumerate:
        words = split(text)
        return enumerate(
            tuple(words[i : i + width]) for i in range(len(words) - width + 1)
        )

    first_doc_ids: dict[tuple, int] = {}
    for doc_id, text in in_order(row for row in rows if row[0] is not None):
        for _, window in enumerate_windows(text):
            first_doc_ids.setdefault(window, doc_id)

    def get_retained_words(doc_id: int | None, text: str | None) -> list[str]:
        starts = [
            i
            for i, window in enumerate_windows(text)
            if doc_id is not None and first_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        return [
            word
            for position, word in enumerate(split(text))
            if position not in removed_positions
        ]

    actual = find_duplicate_substrings(
        create_dataframe(spark, "documents", rows), width
    ).select("doc_id", "text")
    expected = in_order(
        (doc_id, get_retained_words(doc_id, text)) for doc_id, text in rows
    )
    assert expected != in_order((doc_id, split(text)) for doc_id, text in rows)
    assert (
        in_order((doc_id, split(text)) for doc_id, text in collect_sorted_rows(actual))
        == expected
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    differences = {
        (a - b) % period for a, b in product(DIFFERENCE_COVERS[period], repeat=2)
    }
    assert differences == set(range(period))


def test_detects_minimum_length_duplicate_at_every_offset_pair(spark):
    rows = []
    for pair_id, offsets in enumerate(product(range(31), repeat=2)):
        for doc_id, offset in zip((pair_id, 2_000 - pair_id), offsets):
            rows.append(
                (doc_id, f"{prose(10_000 + doc_id, offset)} {prose(pair_id, 50)}")
            )
    rows += [(3_000, f"a {prose(5_000, 49)} b"), (3_001, f"c {prose(5_000, 49)} d")]
    assert_matches_brute_force_dedup(spark, rows, 50)


@pytest.mark.parametrize("width", [50, 6])
def test_deduplicates_overlapping_edited_and_frequent_passages_with_edge_cases(
    spark, width
):
    rng = Random(width)
    word_pool = split(prose(0, 400))

    def make_random_text() -> str:
        starts = (rng.randrange(400) for _ in range(rng.randrange(5)))
        passages = [
            " ".join(word_pool[start : start + rng.randrange(120)]) for start in starts
        ]
        return rng.choice([" ", "\n", " x "]).join(
            [*passages, "la " * rng.randrange(70)]
        )

    rows = [
        (rng.randrange(500), make_random_text()) for _ in range(150)
    ] + make_edge_case_documents()
    rows += [(906, prose(909, 60)), (None, prose(906, 60)), (999, prose(905, 30_000))]
    assert_matches_brute_force_dedup(spark, rows, width)


def test_window_hashes_are_deduplicated_within_task():
    common_fields = {
        "text": "la " * 5_000,
        "repeated": [0],
        "doubtful": list(range(0, 4_980, 31)),
    }
    docs = [
        {"key": {"doc_id": doc_id, "text_hash": 0}, **common_fields}
        for doc_id in range(20)
    ]
    cover = anchors.DifferenceCover(31, DIFFERENCE_COVERS[31], window=50)
    window_hashes = pa.Table.from_batches(
        anchors.hash_windows([pa.RecordBatch.from_pylist(docs)], cover)
    )
    assert len(window_hashes) == len(window_hashes["hash"].unique()) == 21


def test_removes_duplicate_passages_and_preserves_remaining_whitespace(spark):
    shared_passage = prose(1, 55)
    rows = [
        (1, f"A  {shared_passage}", "en", None, -1),
        (2, f" Top\n\n{shared_passage}\nEnd \t", None, "s", 9),
    ]
    rows += [(3, shared_passage), (4, ""), (5, None)]
    docs = with_conflicting_columns(create_dataframe(spark, "documents", rows))
    deduplicated = assert_conflicting_columns_preserved(
        remove_duplicate_substrings(docs), docs
    )
    assert collect_sorted_rows(deduplicated.select(range(5))) == [
        rows[0],
        (2, " Top\n\nEnd \t", None, "s", 11),
        (4, "", None, None, None),
        (5, None, None, None, None),
    ]


def test_corpus_is_shuffled_only_once(spark, larger_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduplicated = remove_duplicate_substrings(
        session.read.parquet(f"{larger_dir}/documents.parquet")
    )
    deduplicated.collect()
    plan = deduplicated._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[key#\d+, doc#", plan)
