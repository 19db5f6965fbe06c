"""A hierarchical index over 64-bit codes in Gray order, based on Tang et al. (2015).

Neighbours in Gray order share most of their bits. Each node stores the bits common to its subtree,
excluding those already fixed by its parent. A search accumulates the Hamming distance to these bits
as it descends, and prunes a subtree as soon as the distance exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

from tellerlake.llm.tasks.arrays import as_lists, run_starts
from tellerlake.operators.graph_task import components

_FAN_OUT = 4
_MAX_FRONTIER_SIZE = 2**15
_MAX_BUFFERED_EDGES = 2**20


class GrayIndex:
    """A Hamming-distance index whose leaves are groups of codes, given by their bitwise AND and OR."""

    def __init__(self, and_bits: np.ndarray, or_bits: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(and_bits) > 1:
            starts = np.arange(0, len(and_bits), _FAN_OUT)
            parent_and = np.bitwise_and.reduceat(and_bits, starts)
            parent_or = np.bitwise_or.reduceat(or_bits, starts)
            parent_varying = np.repeat(parent_and ^ parent_or, _FAN_OUT)[
                : len(and_bits)
            ]
            self._levels.insert(0, (and_bits, parent_varying & ~(and_bits ^ or_bits)))
            and_bits, or_bits = parent_and, parent_or
        self._levels.insert(0, (and_bits, ~(and_bits ^ or_bits)))

    def search(
        self, codes: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and leaf indices of pairs within Hamming distance ``max_distance``.

        At most half of ``max_distance`` may come from the high 32 bits.
        """
        count = len(codes) if len(self._levels[0][0]) else 0
        stack = [
            (0, np.arange(count), np.zeros(count, np.int64), np.zeros(count, np.uint64))
        ]
        while stack:
            depth, *frontier = stack.pop()
            if len(frontier[0]) > _MAX_FRONTIER_SIZE:
                stack.append(
                    (depth, *(array[_MAX_FRONTIER_SIZE:] for array in frontier))
                )
            queries, nodes, diff_bits = (
                array[:_MAX_FRONTIER_SIZE] for array in frontier
            )
            patterns, masks = self._levels[depth]
            level_diff = (
                codes[queries] ^ patterns.take(nodes, mode="clip")
            ) & masks.take(nodes, mode="clip")
            diff_bits = diff_bits | level_diff
            matches = np.flatnonzero(
                (np.bitwise_count(diff_bits) <= max_distance)
                & (np.bitwise_count(diff_bits >> 32) <= max_distance // 2)
                & (nodes < len(patterns))
            )
            if not len(matches):
                continue
            if depth == len(self._levels) - 1:
                yield queries[matches], nodes[matches]
            else:
                children = (
                    nodes[matches, None] * _FAN_OUT + np.arange(_FAN_OUT)
                ).ravel()
                parents = matches.repeat(_FAN_OUT)
                stack.append(
                    (depth + 1, queries[parents], children, diff_bits[parents])
                )


def route(
    batches: Iterable[pa.RecordBatch], upper: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Route each ``rank`` to its own ``cell``, and as a probe to later cells that may match it.

    ``upper`` has one row per cell: its ID, and the bitwise AND and OR of its codes.
    """
    halves = [upper[upper[:, 0] % 2 == half].T.copy() for half in (0, 1)]
    indexes = [(cells[0], GrayIndex(*cells[1:].view(np.uint64))) for cells in halves]
    for batch in batches:
        source_cells = batch["cell"].to_numpy().astype(np.int64)
        ranks = batch["rank"].to_numpy()
        yield _group_by_cell(source_cells, ranks, is_visit=False)
        for half, (cells, index) in enumerate(indexes):
            rows = np.flatnonzero(source_cells % 2 == half)
            for queries, leaves in index.search(
                _to_gray_codes(ranks[rows]), max_distance
            ):
                is_later = cells[leaves] > source_cells[rows[queries]]
                yield _group_by_cell(
                    cells[leaves[is_later]],
                    ranks[rows[queries[is_later]]],
                    is_visit=True,
                )


def link(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Query each cell with its members and probes, and yield spanning forests of the matches."""
    for cell, runs in groupby(_iter_cell_runs(batches), key=lambda run: run[0]):
        for nodes, roots in _iter_spanning_forests(
            _find_near_pairs(runs, max_distance)
        ):
            edges = np.stack([nodes, roots])[:, nodes != roots]
            a, b = (edges << 32 | edges >> 32 if cell % 2 else edges).view(np.int64)
            yield pa.record_batch({"a": a, "b": b})


def _to_gray_codes(ranks: np.ndarray) -> np.ndarray:
    unsigned = ranks.view(np.uint64)
    return unsigned ^ unsigned >> 1


def _group_by_cell(
    cells: np.ndarray, ranks: np.ndarray, is_visit: bool
) -> pa.RecordBatch:
    unique_cells, counts = np.unique(cells, return_counts=True)
    rank_lists = as_lists(ranks[np.argsort(cells)], counts)
    flags = np.full(len(unique_cells), is_visit)
    return pa.record_batch(
        {"cell": unique_cells, "is_visit": flags, "ranks": rank_lists}
    )


def _iter_cell_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, bool, np.ndarray]]:
    for batch in batches:
        run_keys = 2 * batch["cell"].to_numpy() + batch["is_visit"].to_numpy(
            zero_copy_only=False
        )
        starts = run_starts(run_keys)
        for start, stop in zip(starts, [*starts[1:], len(run_keys)]):
            cell, is_visit = divmod(int(run_keys[start]), 2)
            yield cell, bool(is_visit), batch["ranks"][start:stop].flatten().to_numpy()


def _find_near_pairs(
    runs: Iterable[tuple[int, bool, np.ndarray]], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield a cell's matching code pairs. Members come first and are indexed; probes are streamed."""
    for is_visit, group in groupby(runs, key=lambda run: run[1]):
        rank_batches = (ranks for _, _, ranks in group)
        if not is_visit:
            members = np.sort(np.concatenate(list(rank_batches)))
            index = GrayIndex(_to_gray_codes(members), _to_gray_codes(members))
            rank_batches = [members]
        for ranks in rank_batches:
            for queries, leaves in index.search(_to_gray_codes(ranks), max_distance):
                edges = np.stack([ranks[queries], members[leaves]])
                yield _to_gray_codes(edges[:, edges[0] < edges[1]])


def _iter_spanning_forests(
    edge_batches: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    buffer, num_edges = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        num_edges += edges.shape[1]
        if num_edges > _MAX_BUFFERED_EDGES:
            yield components(np.concatenate(buffer, axis=1))
            buffer, num_edges = [], 0
    if num_edges:
        yield components(np.concatenate(buffer, axis=1))
