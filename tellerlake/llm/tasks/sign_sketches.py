"""Prune dissimilar candidates within each filter bucket without shuffling their vectors.

A SimHash sketch stores a vector's sign bit for each of 256 random hyperplanes. Two sketches
differ in a given bit with probability equal to their vectors' angle over pi (Charikar, 2002).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tellerlake.llm.tasks.arrays import (
    as_binaries,
    flat_bytes,
    run_starts,
    align_batches_to_runs,
)
from tellerlake.llm.tasks.cosines import as_matrix

SKETCH_BITS = 256

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class SignSketches:
    planes: np.ndarray
    max_distance: int

    @classmethod
    def tuned(
        cls, dimension: int, threshold: float, max_miss_rate: float, seed: int = 1
    ) -> SignSketches:
        """Tune for a false negative rate of at most ``max_miss_rate`` at the cosine threshold."""
        p = math.acos(threshold) / math.pi
        pmf = [
            math.comb(SKETCH_BITS, k) * p**k * (1 - p) ** (SKETCH_BITS - k)
            for k in range(SKETCH_BITS + 1)
        ]
        max_distance = next(
            k for k in range(SKETCH_BITS + 1) if sum(pmf[k + 1 :]) <= max_miss_rate
        )
        return cls(
            np.random.default_rng(seed).normal(size=(max(dimension, 1), SKETCH_BITS)),
            max_distance,
        )

    def of(self, vectors: pa.Array) -> pa.Array:
        sign_bits = as_matrix(vectors, len(self.planes)) @ self.planes > 0
        return as_binaries(
            np.packbits(sign_bits), np.full(len(vectors), SKETCH_BITS // 8)
        )

    def split_filters(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split postings, sorted by ``filter``, into connected components of similar sketches.

        Singletons are dropped. A component's id is a hash of its points, so identical components
        get the same id across filters.
        """
        for batch in align_batches_to_runs(batches, "filter"):
            sketch_words = (
                flat_bytes(batch["sketch"])[0]
                .view(np.uint64)
                .reshape(-1, SKETCH_BITS // 64)
                .T.copy()
            )
            labels = np.arange(len(batch))
            for start, stop in pairwise(
                [*run_starts(batch["filter"].to_numpy()), len(batch)]
            ):
                labels[start:stop] = start + self._connected(
                    sketch_words[:, start:stop]
                )

            points = batch["point"].to_numpy()
            component_ids = np.zeros(len(batch), np.uint64)
            component_sizes = np.bincount(labels)[labels]
            np.add.at(
                component_ids,
                labels,
                _mix_hash(_mix_hash(_mix_hash(points.view(np.uint64) + 1))),
            )
            columns = {"filter": component_ids[labels].view(np.int64), "point": points}
            yield pa.record_batch(columns).filter(component_sizes > 1)

    def _connected(self, sketch_words: np.ndarray) -> np.ndarray:
        """Label each sketch with the lowest index in its connected component."""
        differing_bits = np.bitwise_count(
            sketch_words[:, :, None] ^ sketch_words[:, None]
        )
        adjacency = differing_bits.sum(axis=0, dtype=np.uint16) <= self.max_distance
        labels = adjacency.argmax(axis=1)
        while (
            (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
            != labels
        ).any():
            labels = min_labels[min_labels]
        return labels


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    return mixed ^ mixed >> 32
