"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tellerlake.llm.embeddings import find_near_duplicate_vectors
from tellerlake.llm.tasks.cap_filters import CapFilters, ProductCode
from tests.llm.support import (
    create_dataframe,
    in_order,
    compute_component_ids,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_vectors_at_similarity(
    centres: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=centres.shape)
    orthogonal = unit(noise - np.vecdot(noise, centres)[:, None] * centres)
    return cosine * centres + math.sqrt(1 - cosine**2) * orthogonal


def get_actual_and_expected_components(
    spark, vectors: np.ndarray, **options
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(n_links, component_id)`` rows from the job and from an all-pairs comparison."""
    vectors = vectors.astype(np.float32).astype(np.float64)
    is_similar = unit(vectors) @ unit(vectors).T >= 0.9
    components = compute_component_ids(range(len(vectors)), np.argwhere(is_similar))
    result = find_near_duplicate_vectors(
        create_dataframe(spark, "embeddings", enumerate(vectors.tolist())), **options
    )
    actual = np.array(collect_sorted_rows(result))
    assert (actual[:, 3] == (actual[:, 0] == actual[:, 2])).all()
    return actual[:, 1:3], np.column_stack([is_similar.sum(axis=1) - 1, components])


def test_list_decoding_returns_exactly_the_filters_above_cap_height():
    rng = np.random.default_rng(0)
    code = ProductCode.random(rng, dimension=24, blocks=3, size=12, height=0.5)
    unit_vectors = unit(rng.normal(size=(200, 24))).astype(np.float32)
    a, b, c = (
        codebook @ np.eye(24)[axes] for axes, codebook in zip(code.axes, code.books)
    )
    directions = (a[:, None, None] + b[:, None] + c).reshape(-1, 24)
    expected = np.argwhere(unit_vectors @ directions.T >= 0.5)
    assert len(expected) > 200
    assert np.column_stack(code.decode(unit_vectors)).tolist() == expected.tolist()


def test_rejects_unachievable_recall(monkeypatch):
    monkeypatch.setattr("tellerlake.llm.tasks.cap_filters._MAX_CODES", 32)
    with pytest.raises(ValueError, match="out of reach"):
        CapFilters.tuned(vectors=1_000, dimension=48, threshold=0.1, recall=0.99)


def test_finds_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    centres = unit(rng.normal(size=(1_000, 64)))
    neighbours = [
        sample_vectors_at_similarity(centres[:600], 0.9001, rng),
        7 * sample_vectors_at_similarity(centres[600:], 0.8999, rng),
    ]
    actual, expected = get_actual_and_expected_components(
        spark, np.concatenate([centres, *neighbours])
    )
    assert (actual[:, 0] <= expected[:, 0]).all()
    assert actual[:, 0].sum() >= 0.97 * expected[:, 0].sum() == 0.97 * 1_200


def test_links_in_dense_clusters_are_counted_once(spark):
    rng = np.random.default_rng(2)
    centres = unit(rng.normal(size=(60, 64)))
    tight_cluster = sample_vectors_at_similarity(centres[[0] * 120], 0.995, rng)
    loose_clusters = sample_vectors_at_similarity(
        centres[[0] * 20 + [1] * 25], 0.955, rng
    )
    vectors = np.concatenate(
        [
            centres,
            tight_cluster,
            loose_clusters,
            tight_cluster[[0] * 30],
            loose_clusters[[30] * 5],
        ]
    )
    actual, expected = get_actual_and_expected_components(
        spark, rng.permutation(vectors), recall=1, block_rows=8
    )
    assert (actual[:, 0] <= expected[:, 0]).all()
    assert actual[:, 0].sum() >= 0.999 * expected[:, 0].sum()
    assert actual[:, 1].tolist() == expected[:, 1].tolist()


def test_maintains_recall_for_oversized_cluster_among_unrelated_vectors(spark):
    rng = np.random.default_rng(3)
    background = unit(rng.normal(size=(1_000, 64)))
    cluster = [
        sample_vectors_at_similarity(background[[0] * n], cosine, rng)
        for n, cosine in ((900, 0.998), (40, 0.93))
    ]
    actual, expected = get_actual_and_expected_components(
        spark, np.concatenate([background, *cluster])
    )
    assert (actual[:, 0] <= expected[:, 0]).all()
    assert actual[-40:, 0].sum() >= 0.95 * expected[-40:, 0].sum()
    assert actual[:, 0].sum() >= 0.99 * expected[:, 0].sum()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]]
    rows = list(enumerate(invalid_vectors * 2, start=10))
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (2, [1, 0]),
        (2, [1, 0]),
        (None, [3e38, 1]),
        (3, [1e-40, 0]),
        (1, [1, 0, 0]),
    ]
    expected += [(2, 3, 2, True)] * 2 + [
        (None, 3, 2, False),
        (3, 3, 2, False),
        (1, 0, 1, True),
    ]
    vectors = with_conflicting_columns(create_dataframe(spark, "embeddings", rows))
    assert collect_sorted_rows(find_near_duplicate_vectors(vectors)) == in_order(
        expected
    )
