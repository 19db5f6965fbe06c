"""Forward and backward algorithms for a hidden Markov model, vectorised across sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from tellerlake.llm.tasks.arrays import (
    lengths_to_offsets,
    parent_indices,
    ranges,
    release_memory,
    slices_by_size,
)
from tellerlake.llm.tasks.lexicon import SMOOTHING, Lexicon, decode_block
from tellerlake.llm.tasks.weight_pages import (
    PAGE_ENTRIES,
    decode_entries,
    to_pages,
    decode_weights,
)

_TOKEN_BATCH_SIZE = 2**17
_SCATTER_ADD_BATCH_ROWS = 2**12
_INITIAL_SELF_TRANSITION_PROB = 0.9


@dataclass(frozen=True)
class HiddenMarkov:
    """Hidden Markov model parameters, packed into a table with one column per state.

    The first row of ``table`` is the initial distribution. It is followed by one row of transition
    probabilities per state, and then one row of emission probabilities per symbol.

    Further symbols may be stored externally as weights, normalised by each state's ``total_weights``.
    """

    table: np.ndarray
    total_weights: np.ndarray | float = 1.0

    @classmethod
    def guess(
        cls, unigram_probs: np.ndarray, states: int, seed: int = 0
    ) -> HiddenMarkov:
        """Initialise with sticky transitions and randomly perturbed emissions to break symmetry."""
        noise = np.random.default_rng(seed).lognormal(size=(len(unigram_probs), states))
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / states
        )
        emissions = unigram_probs[:, None] * noise
        emissions *= unigram_probs.sum() / emissions.sum(0)
        return cls(np.vstack([np.full(states, 1 / states), transitions, emissions]))

    @property
    def states(self) -> int:
        return self.table.shape[1]

    def parts(self, table: np.ndarray) -> list[np.ndarray]:
        """Split a table with this model's layout into initial, transition and emission rows."""
        return np.split(table, [1, 1 + self.states])

    def symbols_of(
        self, ranks: np.ndarray, stored_ranks: np.ndarray, stored_indices: np.ndarray
    ) -> np.ndarray:
        """Map ranks to symbol IDs. Stored words follow the shared symbol, at ``stored_indices``."""
        shared_symbol = len(self.parts(self.table)[-1]) - 1
        symbol_by_rank = np.minimum(
            np.arange(ranks.max() + 1, dtype=np.int32), shared_symbol
        )
        symbol_by_rank[stored_ranks] = shared_symbol + 1 + stored_indices
        return symbol_by_rank[ranks]

    def extended(self, weights: np.ndarray, dtype: type = np.float64) -> HiddenMarkov:
        """Return a copy of this model with emission rows appended for the given stored weights."""
        table = np.vstack([self.table, weights], dtype=dtype)
        table[len(self.table) :] /= self.total_weights
        return HiddenMarkov(table)

    def improved(
        self, expected: np.ndarray, prior: np.ndarray, stored_totals: np.ndarray
    ) -> HiddenMarkov:
        """Run the M-step, given the expected counts and each state's total stored weight.

        Each symbol's ``prior`` pseudocount is added to every state, so no emission is 0.
        """
        transitions, emissions = np.split(expected, [1 + self.states])
        transitions = transitions + SMOOTHING
        emissions = emissions + prior[:, None]
        totals = emissions.sum(0) + stored_totals
        table = np.vstack(
            [transitions / transitions.sum(1, keepdims=True), emissions / totals]
        )
        return HiddenMarkov(table, totals)

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each sequence's exact log10 likelihood with the scaled forward algorithm."""
        predicted, transitions, emissions = self.parts(self.table)
        order, starts, active_counts = _pack_sequences(lengths)
        totals = np.zeros(len(lengths))
        ones = np.ones(self.states)
        for step, num_active in enumerate(active_counts.tolist()):
            forward = predicted[:num_active] * emissions.take(
                symbols[step:].take(starts[:num_active]), axis=0
            )
            scale = forward @ ones
            totals[:num_active] += np.log10(scale)
            predicted = forward @ transitions / scale[:, None]
        return totals[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the expected count of each ``table`` entry with the forward-backward algorithm."""
        totals = np.zeros(self.table.shape)
        self.add_expected(totals, symbols, lengths)
        return totals

    def add_expected(
        self, totals: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
    ) -> None:
        float32_model = HiddenMarkov(self.table.astype(np.float32, copy=False))
        order, starts, _ = _pack_sequences(lengths)
        lengths = lengths[order]
        for chunk in slices_by_size(lengths, _TOKEN_BATCH_SIZE):
            float32_model._add_counts(
                totals, symbols, starts[chunk], _count_active_sequences(lengths[chunk])
            )

    def _add_counts(
        self,
        totals: np.ndarray,
        symbols: np.ndarray,
        starts: np.ndarray,
        active_counts: np.ndarray,
    ) -> None:
        """Run forward-backward over whole sequences, with one window of time steps in memory.

        A first pass checkpoints the forward vectors at the start of each window. The windows are
        then processed in reverse, each passing its backward vectors to the preceding window.
        """
        initial, transitions, _ = self.parts(self.table)
        initial_counts, transition_counts, emission_counts = self.parts(totals)
        windows = [
            (symbols[chunk.start :], starts, active_counts[chunk])
            for chunk in slices_by_size(active_counts, _TOKEN_BATCH_SIZE)
        ]
        checkpoints = [initial]
        for window in windows[:-1]:
            checkpoints.append(self._forward(*window, checkpoints[-1])[-1])

        next_message = initial[:0]
        pair_sums = np.zeros(transitions.shape)
        transitions_t = transitions.T.copy()
        for window in reversed(windows):
            observations, steps, scaled_emissions, posterior, _ = self._forward(
                *window, checkpoints.pop()
            )
            for step in reversed(steps):
                forward = posterior[step.start : step.start + len(next_message)]
                message = scaled_emissions[step]
                pair_sums += forward.T.dot(next_message)
                backward = next_message.dot(transitions_t)
                forward *= backward
                message[: len(next_message)] *= backward
                next_message = message
            # These sums should be 1; renormalise so rounding error cannot accumulate across windows.
            next_message = next_message / posterior[steps[0]].sum(1, keepdims=True)
            _scatter_add_rows(emission_counts, observations, posterior)
        initial_counts += posterior[steps[0]].sum(0)
        transition_counts += pair_sums * transitions

    def _forward(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        active_counts: np.ndarray,
        predicted: np.ndarray,
    ) -> tuple[np.ndarray, list[slice], np.ndarray, np.ndarray, np.ndarray]:
        """Return a window's symbols, steps, scaled emissions, forward vectors and last predictions."""
        _, transitions, emissions = self.parts(self.table)
        observations = symbols[
            starts[ranges(0, active_counts)] + parent_indices(active_counts)
        ].astype(np.int64)
        steps = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(active_counts).tolist())
        ]
        scaled_emissions = emissions.take(observations, axis=0)
        all_ones = np.ones_like(transitions)
        forward = np.empty_like(scaled_emissions)
        for step in steps:
            step_emissions = scaled_emissions[step]
            predicted = predicted[: step.stop - step.start]
            step_emissions /= (predicted * step_emissions).dot(all_ones)
            predicted = np.multiply(predicted, step_emissions, out=forward[step]).dot(
                transitions
            )
        return observations, steps, scaled_emissions, forward, predicted


def expect(
    batches: Iterable[pa.RecordBatch], chain: HiddenMarkov
) -> Iterator[pa.RecordBatch]:
    """Run the E-step on one bundle and yield its expected counts as pages.

    Stored-word weights must come first, with a null ``block`` and sorted by entry, followed by
    the rows of each block. Only one block is held in memory at a time.
    """
    rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    extended_model = chain
    stored_entries = np.empty(0, np.int64)
    totals = np.zeros(chain.table.shape)
    for block_id, block_rows in groupby(rows, lambda row: row["block"][0].as_py()):
        if block_id is None:
            extended_model, stored_entries = _extend_with_stored_weights(
                chain, pa.concat_batches(list(block_rows))
            )
            totals = np.zeros(extended_model.table.shape)
        else:
            extended_model.add_expected(
                totals,
                *_decode_symbols(
                    extended_model, stored_entries, pa.concat_batches(list(block_rows))
                ),
            )
        release_memory()

    entries = np.append(np.arange(len(chain.table)), stored_entries)
    nonzero_rows = totals.any(axis=1).nonzero()[0]
    for page in np.split(
        nonzero_rows, np.flatnonzero(np.diff(entries[nonzero_rows] // PAGE_ENTRIES)) + 1
    ):
        if len(page):
            yield to_pages(entries[page], totals[page])


def _extend_with_stored_weights(
    chain: HiddenMarkov, pages: pa.RecordBatch
) -> tuple[HiddenMarkov, np.ndarray]:
    release_memory()
    return chain.extended(
        decode_weights(pages, chain.states), np.float32
    ), decode_entries(pages)


def _decode_symbols(
    chain: HiddenMarkov, stored_entries: np.ndarray, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block's symbols and sequence lengths for a model extended with ``stored_entries``."""
    words = block.filter(block["page"].is_valid())
    ranks, lengths = decode_block(block.filter(block["page"].is_null()))
    base_model = HiddenMarkov(chain.table[: len(chain.table) - len(stored_entries)])
    stored_indices = np.searchsorted(stored_entries, decode_entries(words))
    return (
        base_model.symbols_of(
            ranks, words["stored_ranks"].flatten().to_numpy(), stored_indices
        ),
        lengths,
    )


def score(
    texts: pa.Table, words: pa.Table, lexicon: Lexicon, chain: HiddenMarkov
) -> pa.Table:
    """Score a block's ``texts``, given the training ``words`` they use that are not in the lexicon."""
    release_memory()
    (ranks, lengths), words = decode_block(texts), _as_batch(words)
    counts = np.zeros(max(ranks.max() + 1, len(lexicon.counts)), np.int64)
    counts[: len(lexicon.counts)] = lexicon.counts
    counts[words["ranks"].flatten().to_numpy()] = words["counts"].flatten().to_numpy()
    stored_words = words.filter(words["weights"].is_valid())
    stored_ranks = stored_words["ranks"].flatten().to_numpy()
    extended_model = chain.extended(decode_weights(stored_words, chain.states))
    stored_indices = np.arange(len(stored_ranks))
    hmm_scores = extended_model.log10_likelihoods(
        chain.symbols_of(ranks, stored_ranks, stored_indices), lengths
    )

    unigram_log_probs = np.log10(lexicon.shares(counts))
    log_probs_given_symbol = unigram_log_probs - np.log10(lexicon.symbol_shares()[-1])
    log_probs_given_symbol[: lexicon.symbols] = log_probs_given_symbol[stored_ranks] = 0
    offsets = lengths_to_offsets(lengths)
    sums = np.empty((3, len(lengths)))
    for chunk in slices_by_size(lengths, _TOKEN_BATCH_SIZE):
        chunk_ranks = ranks[offsets[chunk.start] : offsets[chunk.stop]]
        for total, value_by_rank in zip(
            sums, (counts > 0, unigram_log_probs, log_probs_given_symbol)
        ):
            total[chunk] = np.add.reduceat(
                value_by_rank[chunk_ranks], offsets[chunk] - offsets[chunk.start]
            )
    columns = {
        "doc_id": texts["doc_ids"].combine_chunks().flatten(),
        "n_tokens": lengths,
        "n_known": sums[0].astype(np.int64),
        "base_score": sums[1],
        "score": hmm_scores + sums[2],
    }
    return pa.table(columns)


def _scatter_add_rows(
    totals: np.ndarray, row_indices: np.ndarray, rows: np.ndarray
) -> None:
    """Scatter-add in chunks: ``np.add.at`` is only fast on flat, same-dtype arrays that fit in cache."""
    columns = np.arange(totals.shape[1])
    for start in range(0, len(rows), _SCATTER_ADD_BATCH_ROWS):
        chunk = slice(start, start + _SCATTER_ADD_BATCH_ROWS)
        flat_indices = row_indices[chunk, None] * len(columns) + columns
        np.add.at(
            totals.reshape(-1),
            flat_indices.ravel(),
            rows[chunk].astype(totals.dtype).ravel(),
        )


def _as_batch(table: pa.Table) -> pa.RecordBatch:
    batches = table.combine_chunks().to_batches()
    return batches[0] if batches else pa.RecordBatch.from_pylist([], table.schema)


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the longest-first sequence order, its start offsets and the active count per step."""
    order = np.argsort(-lengths)
    return order, lengths_to_offsets(lengths)[order], _count_active_sequences(lengths)


def _count_active_sequences(lengths: np.ndarray) -> np.ndarray:
    return len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
