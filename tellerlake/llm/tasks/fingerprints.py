"""SimHash fingerprints of a batch of texts."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tellerlake.llm.tasks.arrays import (
    flat_bytes,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    ranges,
    split_words,
    text_slices,
)

SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprints(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Return each text's 64-bit SimHash: the bitwise majority of its shingles' XXH64 hashes."""
    simhashes = np.zeros((len(texts), 8), np.uint8)
    for chunk in text_slices(texts):
        hashes, counts = _shingle_hashes(texts[chunk], shingle_size)
        row_offsets = parent_indices(counts) * 256
        for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                row_offsets + values, minlength=len(counts) * 256
            ).reshape(-1, 256)
            majority = 2 * (histogram @ _BITS_OF_BYTE) > counts[:, None]
            simhashes[chunk, byte_index] = np.packbits(majority, bitorder="little")
    return pa.array(simhashes.view("<i8").ravel())


def _shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all word-shingle hashes and their count per text. A short text forms one shingle."""
    words = split_words(pc.ascii_lower(texts))
    lengths = list_lengths(words)
    widths = np.minimum(lengths, shingle_size)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    buffer, offsets = flat_bytes(pc.binary_join_element_wise(words.flatten(), "", " "))
    first_words = ranges(lengths_to_offsets(lengths)[:-1], counts)
    starts = offsets[first_words]
    stops = offsets[first_words + np.repeat(widths, counts)] - 1
    shingles = map(
        buffer.tobytes().__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    return np.fromiter(hashes, "<u8", len(first_words)), counts
