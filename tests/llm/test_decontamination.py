"""Test decontamination against a brute-force n-gram search."""

import re

import pytest

from tellerlake.llm.decontamination import (
    cut_contaminated,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_dataframe,
    lower,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

QUESTION = "What is the capital of France, and which river runs through it today?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION.upper()),
    (9, "w1 w2"),
    (3, "Straße"),
    (None, "w3 w3 w3"),
    (4, None),
    (5, "?!"),
    (6, prose(1, 14, vocabulary=4)),
]


def compute_expected_contamination(
    doc_text: str | None,
) -> tuple[int, set[int], list[str]]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    doc_words = tokenize(doc_text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(text)) for item_id, text in BENCHMARK_ITEMS if tokenize(text)
    ):
        n = min(len(item_words), 10)
        ngrams = [item_words[i : i + n] for i in range(len(item_words) - n + 1)]
        for start in (
            i for i in range(len(doc_words)) if doc_words[i : i + n] in ngrams
        ):
            matched_positions.update(range(start, start + n))
            matched_ids.add(item_id)
    return len(doc_words), matched_positions, sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("broadcast_bytes", [2**20, 2_500, 1_500])
def test_contamination_matches_brute_force_for_any_broadcast_size(
    spark, broadcast_bytes
):
    rows = [
        (n, prose(n, 40, vocabulary=4)) for n in range(30)
    ] + make_edge_case_documents()
    rows += [
        (40, f"Quiz:\n{QUESTION.lower()}"),
        (41, "STRAßE, STRASSE"),
        (None, "w1-W2"),
    ]
    docs = create_dataframe(spark, "documents", rows)
    benchmark = create_dataframe(spark, "benchmark", BENCHMARK_ITEMS)
    results = find_contamination(
        docs, benchmark, broadcast_bytes=broadcast_bytes
    ).collect()

    def expand_spans(spans) -> set[int]:
        return {position for span in spans for position in range(span.start, span.stop)}

    actual = [
        (r.key.doc_id, r.n_words, expand_spans(r.spans), r["items"]) for r in results
    ]
    expected = [
        (doc_id, *compute_expected_contamination(text)) for doc_id, text in set(rows)
    ]
    assert len(actual) == len(expected) and all(row in actual for row in expected)


def test_removes_contaminated_documents_or_spans(spark):
    rows = [
        (1, f" Intro:\n{QUESTION}  Outro.", None, None, 7),
        (2, QUESTION),
        (2, "Clean  text "),
    ]
    rows += [(3, None), (3, None), (None, "Straße!")]
    docs = with_conflicting_columns(create_dataframe(spark, "documents", rows))
    benchmark = create_dataframe(spark, "benchmark", BENCHMARK_ITEMS)
    clean_rows = [(2, "Clean  text ", None), (3, None, None), (3, None, None)]
    for decontaminate, edited_texts in [
        (drop_contaminated, []),
        (cut_contaminated, [" Intro:\nOutro."]),
    ]:
        result = assert_conflicting_columns_preserved(
            decontaminate(docs, benchmark), docs
        )
        expected = [(1, text, len(text)) for text in edited_texts] + clean_rows
        assert (
            collect_sorted_rows(result.select(["doc_id", "text", "n_chars"]))
            == expected
        )


def test_empty_benchmark_drops_no_documents(spark):
    docs = create_dataframe(spark, "documents", [(1, QUESTION)])
    assert (
        drop_contaminated(docs, create_dataframe(spark, "benchmark", [])).count() == 1
    )
