"""Test the HMM algorithms against brute-force path enumeration, and scores against token counts."""

import math
import zlib
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from tellerlake.llm.language_model import LanguageModel
from tellerlake.llm.queries import language_model_scores
from tellerlake.llm.tasks.markov import HiddenMarkov
from tellerlake.runtime import get_checkpoint_dir
from tests.llm.support import (
    create_dataframe,
    in_order,
    lower,
    make_edge_case_documents,
    prose,
    split,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import shuffled, collect_sorted_rows

END = ""


def tokens(text: str | None) -> list[str]:
    return [*split(lower(text)), END]


def compute_unigram_score(
    text: str | None, counts: Counter, total_weight: float
) -> tuple[int, int, float]:
    doc_tokens = tokens(text)
    score = sum(
        math.log10((counts[token] + 0.1) / total_weight) for token in doc_tokens
    )
    return len(doc_tokens), sum(token in counts for token in doc_tokens), score


def test_likelihoods_and_expected_counts_match_brute_force():
    table = np.random.default_rng(1).uniform(0.1, 1, (1 + 3 + 4, 3))
    hmm = HiddenMarkov(table)
    sequences = [[2, 0, 3], [1], [0, 0, 2, 1, 3], [3, 3, 1]]
    likelihoods, expected = [], np.zeros_like(table)
    for sequence in sequences:
        paths = product(range(3), repeat=len(sequence))
        emission_rows = [4 + symbol for symbol in sequence]
        path_indices = [
            ([0, *(1 + state for state in p[:-1]), *emission_rows], [*p, *p])
            for p in paths
        ]
        likelihoods.append(sum(table[indices].prod() for indices in path_indices))
        for indices in path_indices:
            np.add.at(expected, indices, table[indices].prod() / likelihoods[-1])

    symbols = np.concatenate(sequences)
    lengths = np.array([len(seq) for seq in sequences])
    assert hmm.log10_likelihoods(symbols, lengths) == pytest.approx(
        np.log10(likelihoods)
    )
    assert hmm.expected_counts(symbols, lengths) == pytest.approx(expected, rel=1e-4)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, larger_dir):
    texts = dict(stored_rows(larger_dir, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    total_weight = counts.total() + 0.1 * (len(counts) + 1)
    scored = language_model_scores(spark, larger_dir).collect()
    assert sorted(row.doc_id for row in scored) == sorted(texts)
    for row in scored:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            counts.total(),
        )
        expected = compute_unigram_score(texts[row.doc_id], counts, total_weight)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected, rel=1e-11
        )
    held_out_rows = [row for row in scored if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert gain > 0.15


def test_edge_case_scores_match_reference_with_small_lexicon(spark):
    train_rows = [
        (n, prose(n, 30, vocabulary=8 + n)) for n in range(40)
    ] + make_edge_case_documents()
    docs = with_conflicting_columns(create_dataframe(spark, "documents", train_rows))
    model = LanguageModel.fit(docs, states=2, iterations=1, symbols=5, listed_words=40)
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    symbols = model.lexicon.words[:5].to_pylist()
    total_weight = model.lexicon.total_weight
    rare_weight = total_weight - sum(counts[word] + 0.1 for word in symbols)

    def compute_forward_score(text: str | None) -> float:
        (state_probs,), transitions, emissions = model.chain.parts(model.chain.table)
        log_prob = 0.0
        for token in tokens(text):
            rare_emission = emissions[5] * (counts[token] + 0.1) / rare_weight
            state_probs = state_probs * (
                emissions[symbols.index(token)] if token in symbols else rare_emission
            )
            log_prob = log_prob + math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ transitions
        return log_prob

    rows = [*make_edge_case_documents(), (1, "never seen W1")]
    expected = in_order(
        (
            doc_id,
            *compute_unigram_score(text, counts, total_weight),
            compute_forward_score(text),
        )
        for doc_id, text in rows
    )
    scored = collect_sorted_rows(
        model.score(create_dataframe(spark, "documents", rows))
    )
    assert 5 < len(model.lexicon.words) <= 40
    assert [row[:3] for row in scored] == [row[:3] for row in expected]
    assert [row[3:] for row in scored] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


def forward_backward(table: np.ndarray, symbols: list[int]) -> tuple[float, np.ndarray]:
    """Compute a sequence's log10 likelihood and expected counts, one token at a time."""
    hmm = HiddenMarkov(table)
    expected_counts = np.zeros_like(table)
    (state_probs,), transitions, emissions = hmm.parts(table)
    start_counts, transition_counts, emission_counts = hmm.parts(expected_counts)
    alphas, scales = [], []
    for symbol in symbols:
        scales.append(state_probs @ emissions[symbol])
        alphas.append(state_probs * emissions[symbol] / scales[-1])
        state_probs = alphas[-1] @ transitions
    beta = np.ones(hmm.states)
    for t in range(len(symbols) - 1, 0, -1):
        emission_counts[symbols[t]] += alphas[t] * beta
        weighted_beta = emissions[symbols[t]] * beta / scales[t]
        transition_counts += np.outer(alphas[t - 1], weighted_beta) * transitions
        beta = transitions @ weighted_beta
    start_counts += alphas[0] * beta
    emission_counts[symbols[0]] += start_counts[0]
    return np.log10(scales).sum(), expected_counts


@pytest.mark.parametrize("listed_words", [0, 10])
def test_unlisted_words_are_fitted_and_scored_like_listed_words(spark, listed_words):
    texts = [prose(n, 30, vocabulary=8 + 2 * n) for n in range(40)] + [
        f"{'x' * 70} " * 90,
        None,
    ]
    docs = create_dataframe(spark, "documents", enumerate(texts))
    model = LanguageModel.fit(docs, states=3, iterations=2, listed_words=listed_words)
    counts = Counter(token for text in texts for token in tokens(text))
    total_weight = counts.total() + 0.1 * (len(counts) + 1)
    listed = model.lexicon.words.to_pylist()
    unlisted = [word for word in counts if counts[word] >= 5 and word not in listed]
    assert len(unlisted) > 20 and min(counts.values()) < 5

    symbol_ids = {word: n for n, word in enumerate([*listed, None, *unlisted])}
    rare_id = len(listed)
    unigram_probs = np.array([counts[word] + 0.1 for word in symbol_ids]) / total_weight
    unigram_probs[rare_id] += 1 - unigram_probs.sum()
    initial_table = HiddenMarkov.guess(unigram_probs[: rare_id + 1], 3).table
    table = np.vstack([initial_table, np.tile(unigram_probs[rare_id + 1 :, None], 3)])

    def run_forward_backward(text: str | None) -> tuple[float, np.ndarray]:
        return forward_backward(
            table, [symbol_ids.get(token, rare_id) for token in tokens(text)]
        )

    for _ in range(2):
        transitions, emissions = np.split(
            sum(run_forward_backward(text)[1] for text in texts), [4]
        )
        transitions = transitions + 0.1
        emissions = emissions + len(unigram_probs) / 4 * unigram_probs[:, None]
        table = np.vstack(
            [
                transitions / transitions.sum(1, keepdims=True),
                emissions / emissions.sum(0),
            ]
        )

    def compute_score(text: str | None) -> float:
        rare_weights = [
            counts[token] + 0.1 for token in tokens(text) if token not in symbol_ids
        ]
        return (
            run_forward_backward(text)[0]
            + np.log10(
                np.array(rare_weights) / total_weight / unigram_probs[rare_id]
            ).sum()
        )

    rows = list(enumerate([*texts, f"never seen {unlisted[0]}"]))
    expected = [
        (
            doc_id,
            *compute_unigram_score(text, counts, total_weight),
            compute_score(text),
        )
        for doc_id, text in rows
    ]
    scored = sorted(model.score(create_dataframe(spark, "documents", rows)).collect())
    assert list(map(tuple, scored)) == [
        pytest.approx(row, rel=1e-5) for row in expected
    ]


def test_distinguishes_equally_frequent_words_in_large_vocabulary(spark):
    texts = [
        " ".join(f"t{topic:03}w{n}" for n in range(100)) for topic in range(200)
    ] * 5
    model = LanguageModel.fit(
        create_dataframe(spark, "documents", enumerate(texts)), iterations=1
    )
    eval_docs = create_dataframe(
        spark, "documents", enumerate(["t199w1 t199w2", "t199w1 t198w2"])
    )
    same_topic, mixed_topics = model.score(eval_docs).collect()
    assert same_topic.base_score == pytest.approx(mixed_topics.base_score)
    assert same_topic.score != pytest.approx(mixed_topics.score)


def test_long_text_is_fitted_as_single_sequence(spark):
    text = prose(1, 900, vocabulary=12)
    model = LanguageModel.fit(
        create_dataframe(spark, "documents", [(1, text)]), states=3, iterations=1
    )
    words = model.lexicon.words.to_pylist()
    initial_hmm = HiddenMarkov.guess(model.lexicon.symbol_shares(), 3)
    transitions = (
        forward_backward(initial_hmm.table, list(map(words.index, tokens(text))))[1][:4]
        + 0.1
    )
    assert model.chain.table[:4] == pytest.approx(
        transitions / transitions.sum(1, keepdims=True), rel=1e-4
    )


def test_expected_counts_match_reference_across_chunk_boundaries():
    hmm = HiddenMarkov.guess(np.full(5, 0.2), 3)
    rng = np.random.default_rng(2)
    sequences = [rng.integers(4, size=length) for length in (7, 2**17 + 50, 300)]
    sequences[1][2**17 - 1 : 2**17 + 1] = 4
    expected = sum(forward_backward(hmm.table, seq.tolist())[1] for seq in sequences)
    symbols = np.concatenate(sequences)
    lengths = np.array([len(seq) for seq in sequences])
    assert hmm.expected_counts(symbols, lengths) == pytest.approx(expected, rel=1e-3)


def test_model_fitted_on_empty_corpus_treats_all_words_as_unknown(spark):
    model = LanguageModel.fit(create_dataframe(spark, "documents", []), iterations=1)
    (scored,) = collect_sorted_rows(
        model.score(create_dataframe(spark, "documents", [(1, "a b")]))
    )
    assert scored == pytest.approx((1, 3, 0, 0, 0))


def test_fit_cleans_up_intermediate_checkpoints(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.glob("tellerlake/*"))
    docs = create_dataframe(
        spark, "documents", [(n, prose(n, 30, vocabulary=20)) for n in range(20)]
    )
    model = LanguageModel.fit(docs, states=2, iterations=1, listed_words=5)
    remaining = {
        path.name.rpartition("-")[0]
        for path in set(checkpoint_dir.glob("tellerlake/*")) - existing_paths
    }
    assert remaining == {"word-counts", "stored-words", "emissions"}
    assert model.score(docs).count() == 20


def test_weights_are_shuffled_once_per_task_not_per_block(spark):
    num_blocks = 6 * spark.sparkContext.defaultParallelism
    num_words = 2_000
    num_states = 40
    text_expr = f"array_join(shuffle(sequence(1, {num_words}), 1), ' ') AS text"
    docs = spark.range(num_blocks, numPartitions=num_blocks).selectExpr(text_expr)
    with shuffled(spark) as shuffle_metrics:
        LanguageModel.fit(docs, states=num_states, iterations=2, listed_words=0)
    assert shuffle_metrics["bytes"] < num_blocks * num_words * num_states * 4
