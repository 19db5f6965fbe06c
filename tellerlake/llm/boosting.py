"""Fit the lookup tables of an additive model by cyclic boosting of shallow trees.

Follows Lou, Caruana, Gehrke and Hooker (2013). Each pass fits one shallow tree per feature to the
current residuals. Feature pairs are then ranked by the gain of a tree with one split on each
feature, and the top pairs become interaction terms. Trees are fitted on histograms and added
directly to the lookup tables.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np

from tellerlake.llm.tasks.additive import AdditiveModel, Term, logistic

_BINS, _PAIR_BINS = 256, 16
_LEARNING_RATE = 0.05
_L2_REGULARIZATION = 2.0


def fit_additive_model(
    features: np.ndarray, targets: np.ndarray, passes: int = 40, pairs: int = 8
) -> AdditiveModel:
    """Fit a model of the probability of ``targets``, given one row of ``features`` per target."""
    intercept = float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
    if not len(targets):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(targets), intercept)
    feature_ids = range(features.shape[1])

    main_effects = [
        Term.blank({i: _quantile_bin_edges(features[:, i], _BINS)}) for i in feature_ids
    ]
    _boost(main_effects, features, targets, log_odds, passes, depth=2)

    pair_edges = [_quantile_bin_edges(column, _PAIR_BINS) for column in features.T]
    candidates = [
        Term.blank({a: pair_edges[a], b: pair_edges[b]})
        for a, b in combinations(feature_ids, 2)
    ]

    def score_interaction(term: Term) -> float:
        return _gains(
            _build_histograms(term, term.cells(features), targets, log_odds)
        ).max()

    interactions = sorted(candidates, key=score_interaction, reverse=True)[:pairs]
    _boost(interactions, features, targets, log_odds, passes, depth=1)
    return AdditiveModel(intercept, main_effects + interactions)


def _quantile_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return roughly equal-frequency bin edges, each midway between two observed values."""
    distinct = np.unique(values)
    upper_idx = np.unique(
        np.searchsorted(distinct, np.quantile(values, np.linspace(0, 1, num_bins)))
    )
    upper_idx = upper_idx[upper_idx > 0]
    return (distinct[upper_idx - 1] + distinct[upper_idx]) / 2


def _boost(
    terms: list[Term],
    features: np.ndarray,
    targets: np.ndarray,
    log_odds: np.ndarray,
    passes: int,
    depth: int,
) -> None:
    """Run cyclic boosting, updating the terms' lookup tables and ``log_odds`` in place."""
    bin_ids_by_term = [term.cells(features) for term in terms]
    for _ in range(passes):
        for term, bin_ids in zip(terms, bin_ids_by_term):
            update = _LEARNING_RATE * _fit_tree(
                _build_histograms(term, bin_ids, targets, log_odds), depth
            )
            term.table[...] += update
            log_odds += update.ravel()[bin_ids]


def _build_histograms(
    term: Term, bin_ids: np.ndarray, targets: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the log-likelihood gradient and negative Hessian for each bin of the term's table."""
    probs = logistic(log_odds)
    weights = (targets - probs, probs * (1 - probs))
    sums = [np.bincount(bin_ids, weight, term.table.size) for weight in weights]
    return np.reshape(sums, (2, *term.table.shape))


def _gains(histograms: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting every axis immediately after each bin."""
    region_sums = [histograms]
    for axis in range(1, histograms.ndim):
        left_sums = [sums.cumsum(axis) for sums in region_sums]
        region_sums = left_sums + [sums.take([-1], axis) - sums for sums in left_sums]
    return sum(
        gradient**2 / (hessian + _L2_REGULARIZATION)
        for gradient, hessian in region_sums
    )


def _fit_tree(histograms: np.ndarray, depth: int) -> np.ndarray:
    """Greedily split every axis to the given ``depth`` and return each bin's leaf value."""
    gradient, hessian = histograms
    if depth == 0 or not gradient.size:
        return np.full(
            gradient.shape, gradient.sum() / (hessian.sum() + _L2_REGULARIZATION)
        )
    splits = np.unravel_index(_gains(histograms).argmax(), gradient.shape)
    leaf_values = np.empty(gradient.shape)
    for region in product(
        *((slice(split + 1), slice(split + 1, None)) for split in splits)
    ):
        leaf_values[region] = _fit_tree(histograms[:, *region], depth - 1)
    return leaf_values
