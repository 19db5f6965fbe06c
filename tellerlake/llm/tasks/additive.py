"""Additive model that computes log-odds as a sum of lookup table entries."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class Term:
    """A lookup ``table`` with one axis per feature; ``edges`` maps feature indices to bin edges."""

    edges: dict[int, np.ndarray]
    table: np.ndarray

    @classmethod
    def blank(cls, edges: dict[int, np.ndarray]) -> Term:
        return cls(
            edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges.values()])
        )

    def cells(self, features: np.ndarray) -> np.ndarray:
        """Return the index into the flattened table for each row of features."""
        bins = [
            bin_edges.searchsorted(features[:, index])
            for index, bin_edges in self.edges.items()
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def probability(self, features: np.ndarray) -> np.ndarray:
        contributions = (
            term.table.ravel()[term.cells(features)] for term in self.terms
        )
        return logistic(sum(contributions, np.full(len(features), self.intercept)))
