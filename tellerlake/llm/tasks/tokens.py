"""Batch tokenization with a cache that avoids re-encoding repeated words."""

from __future__ import annotations

import os
import string
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tellerlake.llm.tasks.arrays import (
    as_binaries,
    as_lists,
    flat_bytes,
    lengths_to_offsets,
    ranges,
    text_slices,
)

SLICE_BYTES = 4 * 2**20

_REMEMBERED_WORDS = 600_000
_WORDS_PER_CALL = 256
_VISIBLE, _ALPHANUMERIC, _LEADS_LETTER, _BLANK, _PUNCTUATION = (
    1 << bit for bit in range(5)
)


class Encoder:
    """A caching encoder whose ids exactly match the tokenizer's, without adding special tokens.

    A byte-level tokenizer pre-tokenizes its input with a fixed pattern, and no token crosses those
    splits. Texts are therefore split into words where that pattern is guaranteed to split, and
    token ids are cached per word. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark gives a task one core, so the tokenizer must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._by_word = self._splits_at_words(vocabulary)
        self._kinds = _build_byte_flags(
            unsplit="".join(token.content for token in added_tokens.values())
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._id_offsets = np.zeros(1, np.int64)

    @classmethod
    def of(cls, tokenizer: Broadcast[dict]) -> Encoder:
        """Return the encoder, cached in the broadcast value so a worker reuses it across tasks."""
        if "encoder" not in tokenizer.value:
            tokenizer.value["encoder"] = cls(tokenizer.value["definition"])
        return tokenizer.value["encoder"]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            ids = [self._ids_of(text or "") for text in texts.to_pylist()]
            return np.fromiter(chain.from_iterable(ids), np.uint32), np.array(
                list(map(len, ids))
            )
        starts, lengths, counts = self._look_up(texts)
        return self._ids[ranges(starts, lengths)], counts

    def count(self, texts: pa.Array) -> np.ndarray:
        return (self._look_up(texts) if self._by_word else self.encode(texts))[-1]

    def _splits_at_words(self, vocabulary: dict[str, int]) -> bool:
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(char in vocabulary for char in ByteLevel.alphabet())
            and not any(
                getattr(tokenizer.model, option, None) for option in unsupported_options
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's offset and length in the id cache, and each text's token count."""
        data, offsets = flat_bytes(texts)
        boundaries = self._cuts(data, offsets)
        words = as_binaries(data, np.diff(boundaries)).dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        word_ids = words.indices.to_numpy()
        starts = self._id_offsets[cache_indices]
        stops = self._id_offsets[cache_indices + 1]
        lengths = (stops - starts)[word_ids]
        counts = np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)]
        )
        return starts[word_ids], lengths, counts

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._words) > _REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            num_retained = _REMEMBERED_WORDS // 2
            self._words, self._id_offsets = (
                self._words[:num_retained],
                self._id_offsets[: num_retained + 1],
            )
            self._ids = self._ids[: self._id_offsets[-1]]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find splits before word-ending whitespace or punctuation, and after a single newline."""
        flags = np.concatenate([np.zeros(2, np.uint8), self._kinds[data]])
        current = flags[2:]
        prev = flags[1:-1]
        prev2 = flags[:-2]
        follows_visible = (prev & _VISIBLE | prev2 & _LEADS_LETTER) > 0
        starts_whitespace = (current & _BLANK > 0) & follows_visible
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-1] = starts_whitespace | (current & _PUNCTUATION > 0) & (
            prev & _ALPHANUMERIC > 0
        )
        is_boundary[1:-1] |= (
            starts_whitespace[:-1]
            & (data[:-1] == ord("\n"))
            & (current[1:] & _VISIBLE > 0)
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, words: pa.Array) -> None:
        word_batches = batched(words.cast(pa.string()).to_pylist(), _WORDS_PER_CALL)
        ids = np.fromiter(
            chain.from_iterable(map(self._ids_of, map(list, word_batches))), np.uint32
        )
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flat_bytes(words)[1][1:]
        )
        self._id_offsets = np.concatenate([self._id_offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        self._words = pa.concat_arrays([self._words, words])

    def _ids_of(self, text: str | list[str]) -> list[int]:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return encoding.ids


def count_tokens(texts: pa.Array, tokenizer: Broadcast[dict]) -> pa.Array:
    """Return each text's token count, including the end-of-document token."""
    counts = np.ones(len(texts), np.int64)
    for chunk in text_slices(texts, SLICE_BYTES):
        counts[chunk] += Encoder.of(tokenizer).count(texts[chunk])
    return pa.array(counts)


def encode_texts(texts: pa.Array, tokenizer: Broadcast[dict], end_id: int) -> pa.Array:
    """Return each text's token ids, followed by ``end_id``."""
    encoder = Encoder.of(tokenizer)
    encoded = (
        encoder.encode(texts[chunk]) for chunk in text_slices(texts, SLICE_BYTES)
    )
    id_lists = (
        as_lists(np.insert(ids, np.cumsum(n), end_id).view("i4"), n + 1)
        for ids, n in encoded
    )
    return pa.chunked_array(id_lists, pa.list_(pa.int32())).combine_chunks()


def _build_byte_flags(unsplit: str) -> np.ndarray:
    """Build the per-byte flag table. Texts are never split before a byte found in ``unsplit``."""
    flags = np.zeros(256, np.uint8)
    flags[list((string.ascii_letters + string.digits).encode())] = (
        _VISIBLE | _ALPHANUMERIC
    )
    flags[list(string.punctuation.encode())] = _VISIBLE | _PUNCTUATION
    flags[list(b" \n")] = _BLANK
    # UTF-8 lead bytes of the two-byte characters from U+00C0 on, none of which is whitespace.
    flags[0xC3:0xE0] = _LEADS_LETTER
    flags[list(unsplit.encode())] &= _VISIBLE | _ALPHANUMERIC | _LEADS_LETTER
    return flags
