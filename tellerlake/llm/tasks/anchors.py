"""Hash document anchors and the windows containing selected anchors.

An occurrence is ``settled`` if it can be resolved from the documents in its own slice. Unless it
is the slice's representative for that hash, its hash is then replaced with its document id, which
prevents very common passages from skewing the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tellerlake.llm.tasks.arrays import (
    as_lists,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_starts,
    split_words,
    text_slices,
)

# The bases must be odd to be invertible modulo 2**64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class DifferenceCover:
    period: int
    remainders: tuple[int, ...]
    window: int

    @property
    def anchor(self) -> int:
        """Anchor length in words: the window size minus the maximum shift to a cover position."""
        return self.window - self.period + 1


def hash_anchors(
    batches: Iterable[pa.RecordBatch], cover: DifferenceCover
) -> Iterator[pa.RecordBatch]:
    """Hash each anchor and its ``context``; mark it settled if documents in its slice share it."""
    in_cover = np.isin(np.arange(cover.period), cover.remainders)
    for words in _iter_word_batches(batches):
        is_anchor = in_cover[words.position % cover.period] & (
            words.remaining >= cover.anchor
        )
        starts = np.flatnonzero(
            is_anchor & (words.position + words.remaining >= cover.window)
        )
        hashes = words.hashes(starts, cover.anchor, lane=0)
        leftmost, rightmost = words.windows_around(starts, cover)
        context_hashes = words.hashes(
            leftmost, rightmost - leftmost + cover.window, lane=1
        )

        doc_ids = words.doc_ids[words.owner[starts]]
        min_ids, max_ids = _min_max_doc_ids(hashes, doc_ids)
        is_representative = doc_ids == min_ids
        hash_columns = {
            "context": context_hashes * is_representative,
            "hash": np.where(is_representative, hashes, doc_ids),
        }
        yield words.occurrences(starts, min_ids < max_ids, **hash_columns)


def hash_windows(
    batches: Iterable[pa.RecordBatch], cover: DifferenceCover
) -> Iterator[pa.RecordBatch]:
    """Hash the windows containing ``doubtful`` anchors, and emit known duplicates as settled.

    A window is a known duplicate if it contains a ``repeated`` anchor or occurs in an earlier
    document in the slice. Only a subset of these that covers the same words is emitted.
    """
    for words in _iter_word_batches(batches):
        is_duplicate = words.windows_holding("repeated", cover)
        starts = np.flatnonzero(
            words.windows_holding("doubtful", cover) & ~is_duplicate
        )
        hashes = words.hashes(starts, cover.window, lane=0)
        doc_ids = words.doc_ids[words.owner[starts]]
        is_representative = doc_ids == _min_max_doc_ids(hashes, doc_ids)[0]
        checksums = (
            words.hashes(starts[is_representative], cover.window, lane=1) >> 32
        ).astype(np.int32)
        yield words.occurrences(
            starts[is_representative],
            False,
            check=checksums,
            hash=hashes[is_representative],
        )

        is_duplicate[starts[~is_representative]] = True
        is_interior = np.roll(is_duplicate, 1) & np.roll(is_duplicate, -1)
        duplicate_starts = np.flatnonzero(
            is_duplicate & ~(is_interior & (words.position % cover.window > 0))
        )
        hash_columns = {
            "check": np.zeros(len(duplicate_starts), np.int32),
            "hash": words.doc_ids[words.owner[duplicate_starts]],
        }
        yield words.occurrences(duplicate_starts, True, **hash_columns)


class _WordBatch:
    """A slice's flattened words, each with its document index (``owner``) and ``position``."""

    def __init__(self, docs: pa.RecordBatch):
        self.docs = docs
        self.doc_ids, self._text_hashes = (
            field.to_numpy() for field in docs["key"].flatten()
        )
        words = split_words(docs["text"])
        lengths = list_lengths(words)
        self.offsets = lengths_to_offsets(lengths)
        self.owner = parent_indices(lengths)
        self.position = ranges(0, lengths)
        self.remaining = lengths[self.owner] - self.position

        encoded = words.flatten().cast(pa.binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, vocabulary)), "<u8"
        )
        self._lanes = digests.reshape(-1, 2).T
        self._numbers = encoded.indices.to_numpy()

    def windows_around(
        self, anchors: np.ndarray, cover: DifferenceCover
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of the first and last windows containing each anchor."""
        overhang = np.maximum(cover.window - self.remaining[anchors], 0)
        return (
            anchors - np.minimum(self.position[anchors], cover.period - 1),
            anchors - overhang,
        )

    def windows_holding(self, column: str, cover: DifferenceCover) -> np.ndarray:
        """Return a mask of the words that start a window containing an anchor from ``column``."""
        positions = self.docs[column]
        anchors = (
            np.repeat(self.offsets[:-1], list_lengths(positions)) + positions.flatten()
        )
        leftmost, rightmost = self.windows_around(anchors, cover)
        start_counts = np.bincount(leftmost, minlength=len(self.position) + 1)
        return (
            np.cumsum(
                start_counts - np.bincount(rightmost + 1, minlength=len(start_counts))
            )[:-1]
            > 0
        )

    def hashes(
        self, starts: np.ndarray, width: np.ndarray | int, lane: int
    ) -> np.ndarray:
        """Compute a polynomial rolling hash of ``width`` words at each start, using prefix sums."""
        base = _HASH_BASES[lane]
        n_words = len(self._numbers)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self._lanes[lane][self._numbers] * _powers(base, n_words),
            out=prefix_sums[1:],
        )
        inverse_powers = _powers(pow(base, -1, 2**64), n_words)[starts]
        return (
            (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers
        ).view(np.int64)

    def occurrences(
        self, starts: np.ndarray, settled: np.ndarray | bool, **hash_columns: np.ndarray
    ) -> pa.RecordBatch:
        """Return one row per document and hash: the first ``position``, the rest in ``again``."""
        doc_indices = self.owner[starts]
        positions = self.position[starts].astype(np.int32)
        group_keys = sum(hash_columns.values()) + (
            doc_indices.astype(np.uint64) * _HASH_BASES[0]
        ).view(np.int64)
        order = np.argsort(group_keys, kind="stable")
        group_starts = run_starts(group_keys[order])
        text_order = np.argsort(order[group_starts])
        repeat_counts = np.diff(group_starts, append=len(order))[text_order] - 1
        first_indices = order[group_starts[text_order]]
        repeat_indices = order[ranges(group_starts[text_order] + 1, repeat_counts)]

        key_columns = {
            "doc_id": self.doc_ids[doc_indices],
            "text_hash": self._text_hashes[doc_indices],
        }
        columns = {
            **hash_columns,
            "position": positions,
            **key_columns,
            "settled": np.full(len(starts), settled),
        }
        repeat_positions = pc.if_else(
            repeat_counts > 0, as_lists(positions[repeat_indices], repeat_counts), None
        )
        return (
            pa.record_batch(columns)
            .take(first_indices)
            .append_column("again", repeat_positions)
        )


def _iter_word_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_WordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            docs = batch[row_slice]
            yield _WordBatch(docs.filter(docs["key"].flatten()[0].is_valid()))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _min_max_doc_ids(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the minimum and maximum document id sharing each occurrence's hash."""
    order = np.argsort(hashes)
    starts = run_starts(hashes[order])
    group_bounds = [
        ufunc.reduceat(doc_ids[order], starts) for ufunc in (np.minimum, np.maximum)
    ]
    result = np.empty((2, len(hashes)), np.int64)
    result[:, order] = np.repeat(
        group_bounds, np.diff(starts, append=len(hashes)), axis=1
    )
    return result
