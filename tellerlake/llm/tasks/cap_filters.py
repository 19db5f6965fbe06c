"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

After a random rotation, a vector is split into blocks, each with a small random codebook. A filter
concatenates one codeword from every codebook, so a few hundred codewords yield millions of filters,
and its inner product is the sum of the per-block inner products. A vector matches a filter if that
sum is at least the cap's ``height``. List decoding finds all matches without scanning every filter.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tellerlake.llm.tasks.arrays import (
    as_lists,
    lengths_to_offsets,
    parent_indices,
    ranges,
)
from tellerlake.llm.tasks.cosines import as_matrix

# Larger caps need fewer postings for the same recall, and a false positive costs only a comparison.
_FALSE_POSITIVES_PER_FILTER = 64
_FILTERS_PER_CODE = 1
_MIN_VECTORS = 10_000
_MIN_DIMENSION = 48
_MAX_CODEBOOK_SIZE = 2_048
_MAX_CODES = 512
_TRIAL_PAIRS = 4_000
_VECTOR_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class ProductCode:
    """A product code with per-block coordinate indices (``axes``) and codebooks (``books``)."""

    axes: list[np.ndarray]
    books: list[np.ndarray]
    height: float

    @classmethod
    def random(
        cls,
        rng: np.random.Generator,
        dimension: int,
        blocks: int,
        size: int,
        height: float,
    ) -> ProductCode:
        axes = np.array_split(rng.permutation(dimension), blocks)
        codebooks = (
            _l2_normalise(rng.normal(size=(size, len(block_axes)))) / math.sqrt(blocks)
            for block_axes in axes
        )
        return cls(
            axes, [codebook.astype(np.float32) for codebook in codebooks], height
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter IDs of all matches as parallel arrays.

        Candidates are extended one block at a time, and pruned once they cannot reach the cap
        height even with the best codewords of the remaining blocks.
        """
        scores = [
            unit_vectors[:, axes] @ codebook.T
            for axes, codebook in zip(self.axes, self.books)
        ]
        max_scores = np.stack([block_scores.max(axis=1) for block_scores in scores])
        initial_slack = max_scores.sum(axis=0) - self.height
        row_ids, filter_ids, slack = (
            np.arange(len(unit_vectors)),
            np.zeros(len(unit_vectors), np.int64),
            initial_slack,
        )
        for block_scores, block_max in zip(scores, max_scores):
            feasible = np.flatnonzero(
                block_scores >= (block_max - initial_slack)[:, None]
            )
            rows, codewords = np.divmod(feasible, block_scores.shape[1])
            codeword_counts = np.bincount(rows, minlength=len(unit_vectors))
            extensions = ranges(
                lengths_to_offsets(codeword_counts)[row_ids], codeword_counts[row_ids]
            )
            parents = parent_indices(codeword_counts[row_ids])
            slack = (
                slack[parents]
                - (block_max[rows] - block_scores.ravel()[feasible])[extensions]
            )
            filter_ids = (
                filter_ids[parents] * block_scores.shape[1] + codewords[extensions]
            )
            row_ids, filter_ids, slack = (
                array[slack >= 0] for array in (rows[extensions], filter_ids, slack)
            )
        return row_ids, filter_ids


@dataclass(frozen=True)
class CapFilters:
    """An ensemble of independent product codes, since misses within one code are correlated."""

    rotation: np.ndarray
    codes: list[ProductCode]

    @classmethod
    def tuned(
        cls,
        vectors: int,
        dimension: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> CapFilters:
        """Build filters that reach the target recall with a few dozen false positives each.

        Codes are added until enough random pairs at the threshold share a filter. Because the
        data are randomly rotated, this recall estimate applies to any input pair.
        """
        rng = np.random.default_rng(seed)
        dimension = max(dimension, _MIN_DIMENSION)
        area = _FALSE_POSITIVES_PER_FILTER / max(vectors, _MIN_VECTORS)
        num_filters = _FILTERS_PER_CODE / area
        height = _cap_height(area, dimension)
        num_blocks = max(math.ceil(math.log(num_filters, _MAX_CODEBOOK_SIZE)), 2)
        codebook_size = math.ceil(num_filters ** (1 / num_blocks))

        codes, missed_pairs = [], _sample_pairs_at_cosine(threshold, dimension, rng)
        while missed_pairs.shape[1] > (1 - recall) * _TRIAL_PAIRS:
            if len(codes) == _MAX_CODES:
                raise ValueError(
                    f"A recall of {recall} at a cosine of {threshold} is out of reach"
                )
            codes.append(
                ProductCode.random(rng, dimension, num_blocks, codebook_size, height)
            )
            decoded_sides = (codes[-1].decode(side) for side in missed_pairs)
            postings = (
                filter_ids * _TRIAL_PAIRS + row_ids
                for row_ids, filter_ids in decoded_sides
            )
            missed_pairs = np.delete(
                missed_pairs, np.intersect1d(*postings) % _TRIAL_PAIRS, axis=1
            )
        return cls(np.linalg.qr(rng.normal(size=(dimension, dimension)))[0], codes)

    def filters_of(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's matching filter IDs across all codes. IDs are non-negative."""
        chunks = []
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
            batch = vectors[start : start + _VECTOR_BATCH_SIZE]
            unit_vectors = (
                _l2_normalise(as_matrix(batch, len(self.rotation))) @ self.rotation
            ).astype(np.float32)
            row_ids, filter_ids = zip(
                *(code.decode(unit_vectors) for code in self.codes)
            )
            global_ids = np.concatenate(
                [ids * _MAX_CODES + i for i, ids in enumerate(filter_ids)]
            )
            row_ids = np.concatenate(row_ids)
            counts = np.bincount(row_ids, minlength=len(batch))
            chunks.append(as_lists(global_ids[np.argsort(row_ids)], counts))
        return pa.chunked_array(chunks, pa.list_(pa.int64())).combine_chunks()


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _cap_height(area: float, dimension: int) -> float:
    """Return the inner-product threshold of a cap covering fraction ``area`` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(heights[np.searchsorted(cumulative_area, area * cumulative_area[-1])])


def _sample_pairs_at_cosine(
    cosine: float, dimension: int, rng: np.random.Generator
) -> np.ndarray:
    first, other = _l2_normalise(rng.normal(size=(2, _TRIAL_PAIRS, dimension)))
    orthogonal = _l2_normalise(other - np.vecdot(first, other)[:, None] * first)
    second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
    return np.stack([first, second]).astype(np.float32)
