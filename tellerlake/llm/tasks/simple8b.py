"""Vectorized Simple-8b encoding (Anh and Moffat, 2010) of unsigned 32-bit ids.

The top four bits of each 64-bit word select how many ids are packed into the other 60. An id too
wide for 20 bits is written as ``ESCAPE`` and stored separately, so that it does not reduce the
packing density of nearby ids. Every block of ``BLOCK_IDS`` ids starts a new word, and an offset
table allows any range of blocks to be decoded independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK_IDS = 512
ESCAPE = 2**20 - 1

# Number of ids per word for each selector. The first two selectors encode runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS

_BLOCK_END = 255


@dataclass(frozen=True)
class PackedIds:
    """Encoded ids. ``offsets`` holds each block's word and escape offsets, then a row of totals."""

    offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def decode(self, first_block: int = 0, stop_block: int = -1) -> np.ndarray:
        first_word, first_escape = self.offsets[first_block]
        stop_word, stop_escape = self.offsets[stop_block]
        words = self.words[first_word:stop_word]
        selectors = (words >> 60).astype(np.uint8)
        counts = COUNTS[selectors]
        starts = np.cumsum(counts) - counts
        ids = np.zeros(counts.sum(), "<u4")
        for selector in np.flatnonzero(np.bincount(selectors)):
            word_indices = np.flatnonzero(selectors == selector)
            width = int(WIDTHS[selector])
            selected_words = words[word_indices]
            selected_starts = starts[word_indices]
            for slot in range(COUNTS[selector] if width else 0):
                ids[slot:][selected_starts] = (
                    selected_words >> slot * width & (1 << width) - 1
                )
        ids[ids == ESCAPE] = self.escapes[first_escape:stop_escape]
        return ids


def encode(ids: np.ndarray) -> PackedIds:
    values = np.minimum(ids, ESCAPE)
    starts, selectors = _choose_words(values)
    words = selectors.astype("<u8") << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        selected_words = words[word_indices]
        selected_starts = starts[word_indices]
        for slot in range(COUNTS[selector] if width else 0):
            selected_words |= (
                values[slot:][selected_starts].astype("<u8") << slot * width
            )
        words[word_indices] = selected_words

    escape_indices = np.flatnonzero(values == ESCAPE)
    boundaries = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
    offsets = np.column_stack(
        [
            np.searchsorted(starts, boundaries),
            np.searchsorted(escape_indices, boundaries),
        ]
    )
    return PackedIds(offsets.astype("<u4"), words, ids[escape_indices].astype("<u4"))


def _choose_words(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index and selector, greedily packing as many ids as fit."""
    num_blocks = -(-len(values) // BLOCK_IDS)
    bit_widths = np.full(num_blocks * BLOCK_IDS, _BLOCK_END, np.uint8)
    bit_widths[: len(values)] = np.frexp(values.astype(np.float32))[1]
    # End each block with a sentinel too wide to pack, so that no word crosses a block boundary.
    bit_widths = np.pad(
        bit_widths.reshape(-1, BLOCK_IDS), ((0, 0), (0, 1)), constant_values=_BLOCK_END
    ).ravel()

    best_selectors = np.full(len(bit_widths), len(COUNTS) - 1, np.uint8)
    max_widths = bit_widths
    for selector in reversed(range(len(COUNTS) - 1)):
        extra_slots = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:-extra_slots], max_widths[extra_slots:])
        best_selectors[: len(max_widths)] -= max_widths <= int(WIDTHS[selector])

    is_start = np.zeros(len(bit_widths), bool)
    cursors = np.arange(num_blocks) * (BLOCK_IDS + 1)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + COUNTS[best_selectors[cursors]]
        cursors = cursors[bit_widths[cursors] != _BLOCK_END]
    starts = np.flatnonzero(is_start)
    return starts - starts // (BLOCK_IDS + 1), best_selectors[starts]
