"""Fit a binary linear-chain conditional random field (CRF) by regularized maximum likelihood."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tellerlake.llm.tasks.page_blocks import LinearChainCRF

_STEPS = 120
_LEARNING_RATE = 0.15
_REGULARIZATION = 0.5


def fit_crf(
    sequences: Sequence[Sequence[Sequence[str]]], labels: Sequence[Sequence[bool]]
) -> LinearChainCRF:
    """Fit a CRF on sequences of blocks, where each block is a list of feature names."""
    blocks = [block for sequence in sequences for block in sequence]
    if not blocks:
        return LinearChainCRF({}, [[0.0, 0.0], [0.0, 0.0]])
    vocab: dict[str, int] = {}
    feature_ids = np.array(
        [vocab.setdefault(name, len(vocab)) for block in blocks for name in block]
    )
    block_ids = np.repeat(np.arange(len(blocks)), [len(block) for block in blocks])
    lengths = np.array([len(sequence) for sequence in sequences])
    mask = np.arange(lengths.max()) < lengths[:, None]
    targets = np.zeros(mask.shape, int)
    targets[mask] = np.concatenate(labels)
    observed_counts = np.bincount(
        (2 * targets[:, :-1] + targets[:, 1:])[mask[:, 1:]], minlength=4
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        scores = np.zeros(mask.shape)
        scores[mask] = np.bincount(block_ids, params[feature_ids], len(blocks))
        marginals, expected_counts = compute_marginals(
            scores, mask, params[-4:].reshape(2, 2)
        )
        feature_grad = np.bincount(
            feature_ids, (targets - marginals)[mask][block_ids], len(vocab)
        )
        return (
            np.concatenate([feature_grad, observed_counts - expected_counts.ravel()])
            - _REGULARIZATION * params
        )

    # Adam (Kingma and Ba, 2015), with the learning rate decaying linearly to zero.
    params, first_moment, second_moment = np.zeros((3, len(vocab) + 4))
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        direction = first_moment / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-9)
        params = params + _LEARNING_RATE * (1 - step / _STEPS) * direction
    transitions = params[-4:].reshape(2, 2).tolist()
    return LinearChainCRF(dict(zip(vocab, params.tolist())), transitions)


def compute_marginals(
    scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on padded sequences, given each block's emission score for label 1.

    Return each block's marginal probability of label 1 and the expected label transition counts.
    """
    emission_potentials = np.exp(np.stack([-scores, scores], axis=-1) / 2)
    transition_potentials = np.exp(transitions)
    forward = emission_potentials.copy()
    backward = np.ones_like(emission_potentials)
    for pos in range(scores.shape[1]):
        if pos:
            forward[:, pos] *= forward[:, pos - 1] @ transition_potentials
        forward[:, pos] /= forward[:, pos].sum(axis=1, keepdims=True)

    expected_counts = np.zeros((2, 2))
    for pos in range(scores.shape[1] - 1, 0, -1):
        active = mask[:, pos]
        forward_msg = forward[active, pos - 1]
        backward_msg = emission_potentials[active, pos] * backward[active, pos]
        backward_msg /= ((forward_msg @ transition_potentials) * backward_msg).sum(
            axis=1, keepdims=True
        )
        backward[active, pos - 1] = backward_msg @ transition_potentials.T
        expected_counts += transition_potentials * (forward_msg.T @ backward_msg)
    return forward[..., 1] * backward[..., 1], expected_counts
