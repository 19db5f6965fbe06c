"""Tokenisation for the language model, and the in-memory vocabulary used by its tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from tellerlake.llm.tasks.arrays import (
    as_lists,
    list_lengths,
    lengths_to_offsets,
    release_memory,
    text_slices,
)

SMOOTHING = 0.1

_SLICE_BYTES = 6 * 2**20
_BLOCK_BYTES = 28 * 2**20


def split_tokens(texts: pa.Array) -> pa.Array:
    """Split each text into ASCII-lowercased words, followed by an empty end-of-text token."""
    lowered = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    terminated = pc.binary_join_element_wise(lowered, "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the count of each distinct token per batch."""
    for batch in batches:
        yield _count_words(batch["text"])
        release_memory()


def _count_words(texts: pa.Array) -> pa.RecordBatch:
    partial_counts = []
    for chunk in text_slices(texts, _SLICE_BYTES):
        partial_counts.append(split_tokens(texts[chunk]).flatten().value_counts())
        release_memory()
    words, counts = pa.concat_arrays(partial_counts).flatten()
    encoded = words.dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(np.int64)
    return pa.record_batch({"word": encoded.dictionary, "count": totals})


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary of frequent ``words``, sorted by descending ``counts``.

    ``tokens`` and ``distinct`` are the corpus-wide token and distinct-word counts. The first
    ``symbols`` words each have a dedicated symbol. So do ``stored`` words outside this vocabulary,
    which account for ``stored_tokens`` tokens. All other words share the symbol ID ``symbols``.
    """

    words: pa.Array
    counts: np.ndarray
    symbols: int
    tokens: int
    distinct: int
    stored: int = 0
    stored_tokens: int = 0

    @property
    def total_weight(self) -> float:
        return self.tokens + SMOOTHING * (self.distinct + 1)

    def shares(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probabilities for the given word counts."""
        return (counts + SMOOTHING) / self.total_weight

    def symbol_shares(self) -> np.ndarray:
        """Return the unigram probabilities of the in-vocabulary symbols, then the shared symbol."""
        symbol_counts = self.counts[: self.symbols]
        other_tokens = self.tokens - symbol_counts.sum() - self.stored_tokens
        other_words = self.distinct - self.symbols - self.stored
        return self.shares(
            np.append(symbol_counts, other_tokens + SMOOTHING * other_words)
        )

    def look_up(
        self, texts: pa.Array
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the tokens, their ranks and the token count per text, one chunk at a time.

        Out-of-vocabulary (OOV) words get the rank ``len(self.words)``.
        """
        for chunk in text_slices(texts, _SLICE_BYTES):
            token_lists = split_tokens(texts[chunk])
            ranks = pc.index_in(token_lists.flatten(), self.words.cast(pa.string()))
            yield token_lists.flatten(), ranks.fill_null(
                len(self.words)
            ).to_numpy(), list_lengths(token_lists)

    def encode(self, batches: list[pa.RecordBatch]) -> dict[str, pa.Array]:
        """Encode each batch of a block as a row of ``doc_ids``, ``lengths`` and compressed ``ranks``.

        Out-of-vocabulary words are ranked after the vocabulary, in order of first occurrence. Each
        row lists the ``new_words`` that its batch introduces, with ranks starting at ``first_rank``.
        """
        ranks, lengths, oov_tokens = [], [], []
        for batch in batches:
            for tokens, chunk_ranks, chunk_lengths in self.look_up(batch["text"]):
                ranks.append(chunk_ranks)
                lengths.append(chunk_lengths)
                oov_tokens.append(tokens.filter(chunk_ranks == len(self.words)))
            release_memory()
        ranks, lengths = np.concatenate(ranks, dtype=np.int32), np.concatenate(lengths)
        encoded = pa.concat_arrays(oov_tokens).dictionary_encode()
        oov_ids = encoded.indices.to_numpy()
        oov_positions = np.flatnonzero(ranks == len(self.words))
        ranks[oov_positions] += oov_ids

        sizes = np.array([len(batch) for batch in batches])
        token_offsets = lengths_to_offsets(lengths)[lengths_to_offsets(sizes)]
        oov_offsets = np.append(0, np.maximum.accumulate(oov_ids) + 1)[
            np.searchsorted(oov_positions, token_offsets)
        ]
        return {
            "doc_ids": as_lists(
                pa.concat_arrays([batch["doc_id"] for batch in batches]), sizes
            ),
            "lengths": as_lists(lengths, sizes),
            "ranks": pa.array(
                [
                    _compress_ranks(batch_ranks)
                    for batch_ranks in np.split(ranks, token_offsets[1:-1])
                ]
            ),
            "first_rank": pa.array(len(self.words) + oov_offsets[:-1], pa.int32()),
            "new_words": as_lists(encoded.dictionary, np.diff(oov_offsets)),
        }


def encode_blocks(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    """Yield encoded texts, tagged with the ID of the ``block`` that their ranks are scoped to."""
    partition_id = TaskContext.get().partitionId()
    for block_index, block_batches in enumerate(_iter_blocks(batches)):
        block_ids = np.full(len(block_batches), partition_id << 32 | block_index)
        yield pa.record_batch({"block": block_ids, **lexicon.encode(block_batches)})
        block_batches.clear()
        release_memory()


def decode_block(block: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block into a flat array of token ranks and the token count per text."""
    lengths = [batch_lengths.values.to_numpy() for batch_lengths in block["lengths"]]
    ranks = []
    for compressed, batch_lengths in zip(block["ranks"], lengths):
        byte_planes = np.frombuffer(
            pa.decompress(compressed.as_buffer(), 4 * batch_lengths.sum(), "zstd"),
            np.uint8,
        )
        ranks.append(np.column_stack(np.split(byte_planes, 4)).view(np.int32).ravel())
    return np.concatenate(ranks), np.concatenate(lengths)


def _compress_ranks(ranks: np.ndarray) -> bytes:
    """Byte-shuffle and compress ranks. Most high bytes are 0, so they compress best when grouped."""
    return pa.compress(
        ranks.view(np.uint8).reshape(-1, 4).T.copy(), "zstd", asbytes=True
    )


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Group whole rows into blocks of roughly ``_BLOCK_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk in text_slices(batch["text"], _SLICE_BYTES):
            buffer.append(batch[chunk])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= _BLOCK_BYTES:
                yield buffer
                buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer
