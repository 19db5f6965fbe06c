"""Test the corpus pipeline with synthetic documents that target individual filter stages."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    SCHEMAS,
    assert_conflicting_columns_preserved,
    create_dataframe,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)

CLEAN_DOCS = {doc_id: prose(doc_id, 100 + 30 * doc_id) for doc_id in range(40)}
SPAM_DOCS = {doc_id: "BUY!! NOW!! " * doc_id for doc_id in range(100, 125)}
QUESTION = prose(300, 20)
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: CLEAN_DOCS[39].replace(" ", "\n", 1) + " w1",
    202: f"{prose(202, 200)} {prose(5, 80)}",
    203: f"{prose(203, 200)} {QUESTION}",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    texts = CLEAN_DOCS | SPAM_DOCS | INJECTED_DOCS
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, "en", f"s{doc_id % 7}", len(text))
            for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | SPAM_DOCS
        ],
        benchmark=[(1, QUESTION)],
    )


def test_each_stage_removes_only_targeted_content(spark, data_dir, tmp_path):
    pieces = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    stage_outputs = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.column_names == SCHEMAS["documents"].names for table in stage_outputs
    )
    trimmed_docs = {202: f"{prose(202, 200)} "}
    assert [
        dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
        for table in stage_outputs
    ] == [
        CLEAN_DOCS | INJECTED_DOCS,
        CLEAN_DOCS | {202: INJECTED_DOCS[202], 203: INJECTED_DOCS[203]},
        CLEAN_DOCS | trimmed_docs | {203: INJECTED_DOCS[203]},
        CLEAN_DOCS | trimmed_docs,
    ]
    assert {piece.doc_id for piece in pieces.collect()} == {*CLEAN_DOCS, 202}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filter_stage_handles_edge_cases_and_preserves_columns(
    spark, data_dir, name, stage
):
    docs = with_conflicting_columns(
        create_dataframe(spark, "documents", make_edge_case_documents())
    )
    filtered = assert_conflicting_columns_preserved(stage(spark, docs, data_dir), docs)
    assert filtered["doc_id"].to_pylist().count(907) == 2


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
