"""Best-fit bin packing with conflicts for a single bounded group of chunks."""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
import pyarrow.compute as pc


def pack_group(chunks: pa.Table, capacity: int) -> pa.Table:
    """Assign each chunk to the best-fitting bin with no chunk from the same source or cluster.

    Open bins are sorted by remaining capacity, and each tracks its sources and clusters in
    bitmasks. The search scans forward from the first bin with enough space. A bin's id is the
    ``number`` of its first chunk.
    """
    chunks = _sort_for_packing(chunks)
    open_bins: list[tuple[int, int, int, int]] = []
    bin_ids, bin_offsets = [], []
    for chunk_id, size, source_bit, cluster_bit in zip(
        chunks["number"].to_pylist(),
        chunks["n_tokens"].to_pylist(),
        _to_bitmasks(chunks["source"]),
        _to_bitmasks(chunks["cluster_id"]),
    ):
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            free_space, bin_id, source_mask, cluster_mask = open_bins[index]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[index]
                break
        else:
            free_space = capacity
            bin_id = chunk_id
            source_mask = 0
            cluster_mask = 0
        bin_ids.append(bin_id)
        bin_offsets.append(capacity - free_space)
        insort(
            open_bins,
            (
                free_space - size,
                bin_id,
                source_mask | source_bit,
                cluster_mask | cluster_bit,
            ),
        )
    return (
        chunks.drop_columns(["number", "group"])
        .append_column("bin_id", pa.array(bin_ids, pa.int64()))
        .append_column("bin_offset", pa.array(bin_offsets, pa.int64()))
    )


def _sort_for_packing(chunks: pa.Table) -> pa.Table:
    """Sort by descending length, moving the most frequent source or cluster to the front.

    Its chunks each need a separate bin. If packed last, the short ones would find all bins full.
    """
    chunks = chunks.sort_by([("n_tokens", "descending"), ("number", "ascending")])
    encoded_columns = (
        _dictionary_indices(chunks[column]) for column in ("source", "cluster_id")
    )
    mode_masks = (
        pc.is_in(indices, pc.mode(indices).field("mode")) for indices in encoded_columns
    )
    is_most_frequent = max(mode_masks, key=lambda mask: mask.true_count)
    return pa.concat_tables(
        [chunks.filter(is_most_frequent), chunks.filter(pc.invert(is_most_frequent))]
    )


def _dictionary_indices(values: pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks().dictionary_encode().indices


def _to_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Map each distinct value to a unique single-bit mask, and null to 0."""
    return [
        0 if index is None else 1 << index
        for index in _dictionary_indices(values).to_pylist()
    ]
