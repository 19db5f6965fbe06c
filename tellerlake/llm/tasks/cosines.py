"""Double-precision cosine similarity for vector pairs and for all pairs within a tile."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tellerlake.llm.tasks.arrays import (
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    run_starts,
    align_batches_to_runs,
)
from tellerlake.operators.graph_task import components


def as_matrix(vectors: pa.Array, dimension: int | None = None) -> np.ndarray:
    """Return a zero-padded matrix, with rows scaled by powers of two so squares cannot overflow."""
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(vectors), dimension or lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def pair_cosines(first: pa.Array, second: pa.Array) -> pa.Array:
    """Return the cosine similarity of each pair, or null if their dimensions differ."""
    lengths = np.stack([list_lengths(first), list_lengths(second)])
    a, b = (as_matrix(vectors, lengths.max(initial=1)) for vectors in (first, second))
    cosines = np.vecdot(a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
    return pa.array(cosines, mask=lengths[0] != lengths[1])


def verify_tiles(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each matched ``point`` with its component ``root`` and weighted degree (``links``).

    Rows must be sorted by tile. Edges are weighted by the neighbour's ``copies``. Pairs in the
    same clique, and pairs that share an earlier filter, are counted elsewhere.
    """
    for batch in align_batches_to_runs(batches, "tile"):
        row_pairs = np.concatenate(
            [np.zeros((2, 0), np.int64), *_find_similar_pairs(batch, threshold)], axis=1
        )
        edges = batch["point"].to_numpy()[row_pairs]
        nodes, roots = components(edges)
        degrees = np.zeros(len(nodes), np.int64)
        np.add.at(
            degrees,
            np.searchsorted(nodes, edges),
            batch["copies"].to_numpy()[row_pairs[::-1]],
        )
        yield pa.record_batch({"point": nodes, "root": roots, "links": degrees})


def _find_similar_pairs(
    batch: pa.RecordBatch, threshold: float
) -> Iterator[np.ndarray]:
    vectors = as_matrix(batch["embedding"])
    lengths = list_lengths(batch["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    sides = batch["side"].to_numpy()
    cliques = batch["clique"].fill_null(-1).to_numpy()
    earlier_filters = batch["earlier"].flatten().to_numpy()
    earlier_counts = list_lengths(batch["earlier"])
    earlier_offsets = lengths_to_offsets(earlier_counts)
    for start, stop in pairwise(
        [*run_starts(batch["tile"].to_numpy()).tolist(), len(batch)]
    ):
        tile = slice(start, stop)
        is_similar = (
            vectors[tile] @ vectors[tile].T / (norms[tile, None] * norms[tile])
            >= threshold
        )
        np.fill_diagonal(is_similar, False)
        if not is_similar.any():
            continue
        tile_earlier_filters = earlier_filters[
            earlier_offsets[start] : earlier_offsets[stop]
        ]
        is_similar &= ~_lists_overlap(tile_earlier_filters, earlier_counts[tile])
        a, b = row_pairs = start + np.stack(np.nonzero(is_similar))
        is_eligible = (a < b) & (sides[a] == -sides[b]) & (lengths[a] == lengths[b])
        yield row_pairs[
            :, is_eligible & ((cliques[a] != cliques[b]) | (cliques[a] < 0))
        ]


def _lists_overlap(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking the pairs of lists that have a value in common."""
    _, value_ids, counts = np.unique(values, return_inverse=True, return_counts=True)
    columns = np.cumsum(counts > 1)
    is_shared = (counts > 1)[value_ids]
    incidence = np.zeros((len(lengths), columns.max(initial=0) + 1), np.float32)
    incidence[parent_indices(lengths)[is_shared], columns[value_ids[is_shared]]] = 1
    return incidence @ incidence.T > 0
