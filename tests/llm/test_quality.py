"""Test the quality classifier on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tellerlake.llm.boosting import fit_additive_model
from tellerlake.llm.quality import QualityClassifier
from tellerlake.llm.queries import quality_scores
from tellerlake.llm.tasks.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_dataframe,
    make_edge_case_documents,
    prose,
    stored_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_text_statistics_are_independent_of_other_rows_in_batch():
    text = "Go go go go!\nGo go go go!"
    single_stats = compute_text_statistics(pa.array([text]))[0]
    batched_stats = compute_text_statistics(pa.array(["Go", text, None]))[1]
    stats = dict(zip(STATISTICS, single_stats))
    assert single_stats.tolist() == batched_stats.tolist()
    assert (stats["words"], stats["capitals"], stats["exclamations"]) == (
        8,
        2 / 25,
        2 / 25,
    )
    assert (stats["distinct_words"], stats["commonest_word"]) == (3 / 8, 4 / 8)
    assert (stats["doubled_words"], stats["distinct_lines"]) == (2 / 8, 1 / 2)


def test_learning_feature_interaction_requires_pairwise_terms():
    features = np.random.default_rng(0).normal(size=(3_000, 4))
    targets = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def compute_accuracy(pairs: int) -> float:
        model = fit_additive_model(
            features[:2_000], targets[:2_000].astype(float), pairs=pairs
        )
        return np.mean((model.probability(features[2_000:]) > 0.5) == targets[2_000:])

    assert compute_accuracy(pairs=0) < 0.6 and compute_accuracy(pairs=1) > 0.9


def test_predicts_held_out_labels(spark, larger_dir):
    labels = dict(stored_rows(larger_dir, "labels", "doc_id", "quality"))
    scored = quality_scores(spark, larger_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    held_out_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in held_out_rows
                    if labels[r.doc_id] == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = stored_rows(sample_dir, "labels", "doc_id", "quality")
    flipped_labels = [
        (doc_id, quality ^ is_held_out(doc_id)) for doc_id, quality in labels
    ]
    documents = stored_rows(sample_dir, "documents", "doc_id", "text")
    flipped_dir = write_corpus(tmp_path, documents=documents, labels=flipped_labels)
    assert collect_sorted_rows(
        quality_scores(spark, flipped_dir)
    ) == collect_sorted_rows(quality_scores(spark, sample_dir))


def test_handles_edge_case_documents_and_labels(spark):
    rows = [(n, prose(n, 50) if n % 2 else "BUY!! " * (20 + n)) for n in range(60)]
    labels = [(n, n % 2) for n in range(60)] * 2 + [
        (None, 1),
        (1, None),
        (3, 7),
        (900, 0),
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, "documents", rows + make_edge_case_documents())
    )
    classifier = QualityClassifier.fit(
        docs, create_dataframe(spark, "labels", labels), max_labels=40
    )
    scores = [
        score for (score,) in collect_sorted_rows(docs.select(classifier.score()))
    ]
    assert len(scores) == docs.count() and all(0 < score < 1 for score in scores)
    retained_ids = assert_conflicting_columns_preserved(classifier.keep(docs), docs)[
        "doc_id"
    ].to_pylist()
    assert set(retained_ids) & set(range(60)) == set(range(1, 60, 2))
    assert retained_ids.count(906) == 2


def test_score_is_neutral_without_training_labels(spark):
    docs = create_dataframe(spark, "documents", [(1, "text")])
    classifier = QualityClassifier.fit(docs, create_dataframe(spark, "labels", []))
    assert docs.select(classifier.score()).first()[0] == pytest.approx(0.5)
