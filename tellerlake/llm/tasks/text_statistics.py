"""Document-level statistics for quality filtering in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tellerlake.llm.tasks.arrays import (
    flat_bytes,
    list_lengths,
    parent_indices,
    split_words,
    text_slices,
)

# Byte classes whose ratios are measured. Where classes overlap, the later one takes precedence.
_BYTE_CLASSES = {
    "symbols": bytes(range(128)),
    "non_ascii": bytes(range(128, 256)),
    "small_letters": string.ascii_lowercase.encode(),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": string.whitespace.encode(),
    "full_stops": b".?",
    "commas": b",;:",
    "exclamations": b"!",
}
STATISTICS = (
    *_BYTE_CLASSES,
    "words",
    "bytes_per_word",
    "short_words",
    "long_words",
    "distinct_words",
    "vocabulary_growth",
    "commonest_word",
    "doubled_words",
    "distinct_phrases",
    "words_per_line",
    "distinct_lines",
)

_SHORT_WORD, _LONG_WORD = 3, 15
_VALUE_BITS = 40


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row per text and a column per entry in ``STATISTICS``. Most values are ratios."""
    values = np.zeros((len(texts), len(STATISTICS)))
    for chunk in text_slices(texts):
        stats = _byte_statistics(texts[chunk]) | _word_statistics(texts[chunk])
        values[chunk] = np.column_stack([stats[name] for name in STATISTICS])
    return values


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    num_classes = len(_BYTE_CLASSES)
    for class_index, members in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(members)] = class_index
    data, offsets = flat_bytes(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * num_classes, np.diff(offsets))
    bin_indices += byte_to_class[data]
    counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return dict(zip(_BYTE_CLASSES, counts.T / np.maximum(np.diff(offsets), 1)))


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lines = pc.split_pattern(texts, "\n")
    (text_ids, word_ids), word_counts = _dictionary_encode_lists(words), list_lengths(
        words
    )
    word_lengths = pc.binary_length(words.flatten()).to_numpy()
    divisor = np.maximum(word_counts, 1)
    line_counts = np.maximum(list_lengths(lines), 1)

    def sum_by_text(
        selected_text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(selected_text_ids, weights, len(texts))

    vocab_text_ids, frequencies = _count_distinct_pairs(text_ids, word_ids)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, vocab_text_ids, frequencies)
    repeats_previous = (word_ids[1:] == word_ids[:-1]) & (text_ids[1:] == text_ids[:-1])
    in_same_text = text_ids[2:] == text_ids[:-2]
    trigram_hashes = (
        word_ids[:-2] * 1_000_003 + word_ids[1:-1]
    ) * 1_000_003 + word_ids[2:]
    trigram_text_ids, _ = _count_distinct_pairs(
        text_ids[2:][in_same_text], trigram_hashes[in_same_text]
    )
    return {
        "words": word_counts,
        "bytes_per_word": sum_by_text(text_ids, word_lengths) / divisor,
        "short_words": sum_by_text(text_ids[word_lengths <= _SHORT_WORD]) / divisor,
        "long_words": sum_by_text(text_ids[word_lengths >= _LONG_WORD]) / divisor,
        "distinct_words": sum_by_text(vocab_text_ids) / divisor,
        "vocabulary_growth": np.log1p(sum_by_text(vocab_text_ids)) / np.log1p(divisor),
        "commonest_word": max_frequencies / divisor,
        "doubled_words": sum_by_text(text_ids[1:][repeats_previous]) / divisor,
        "distinct_phrases": (sum_by_text(trigram_text_ids) + np.minimum(word_counts, 2))
        / divisor,
        "words_per_line": word_counts / line_counts,
        "distinct_lines": sum_by_text(
            _count_distinct_pairs(*_dictionary_encode_lists(lines))[0]
        )
        / line_counts,
    }


def _dictionary_encode_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent list index and dictionary code of each string in the lists."""
    codes = lists.flatten().dictionary_encode().indices.to_numpy()
    return parent_indices(list_lengths(lists)), codes.astype(np.int64)


def _count_distinct_pairs(
    text_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text id and occurrence count of each distinct (text id, value) pair."""
    pairs, counts = np.unique(
        text_ids << _VALUE_BITS | values % 2**_VALUE_BITS, return_counts=True
    )
    return pairs >> _VALUE_BITS, counts
