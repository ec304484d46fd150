"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup tables: one over the bins of each feature, and one over the coarser bins of each
selected feature pair. Tables are trained by cyclic boosting, which updates each in turn with a shallow tree scaled
by the learning rate.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``damping`` is an L2 term added to each leaf's Hessian to shrink small leaves."""

    bins: int = 64
    pair_bins: int = 12
    pairs: int = 8
    rounds: int = 60
    pair_rounds: int = 30
    tree_depth: int = 2
    learning_rate: float = 0.05
    damping: float = 5.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature. A value equal to a bin edge falls into the lower bin."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        contributions = (term.table.ravel()[term.cells(values)] for term in self.terms)
        return sum(contributions, np.full(len(values), self.intercept))

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(values))

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit a model to a feature matrix and labels in [0, 1]. With no training rows, it always predicts 0.5."""
        intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        if not len(labels):
            return cls(intercept, ())
        trainer = _Trainer(values, labels, intercept, config)
        features = range(values.shape[1])
        main_edges = [
            _compute_bin_edges(values[:, feature], config.bins) for feature in features
        ]
        main_effects = trainer.boost(
            [_init_term((feature,), main_edges) for feature in features], config.rounds
        )

        # Rank feature pairs by the gain of a single tree fitted to the main-effect residuals.
        pair_edges = [
            _compute_bin_edges(values[:, feature], config.pair_bins)
            for feature in features
        ]
        ranked_pairs = sorted(
            (_init_term(pair, pair_edges) for pair in combinations(features, 2)),
            key=trainer.gain,
        )
        return cls(
            intercept,
            (
                *main_effects,
                *trainer.boost(ranked_pairs[::-1][: config.pairs], config.pair_rounds),
            ),
        )


class _Trainer:
    """Newton boosting with logistic loss. Trees are fitted to histograms of per-cell residual and Hessian sums."""

    def __init__(
        self,
        values: np.ndarray,
        labels: np.ndarray,
        intercept: float,
        config: BoostingConfig,
    ) -> None:
        self._values = values
        self._labels = labels
        self._boosting = config
        self._log_odds = np.full(len(labels), intercept)

    def boost(self, terms: list[Term], rounds: int) -> list[Term]:
        term_cells = [(term, term.cells(self._values)) for term in terms]
        for term, cells in term_cells * rounds:
            step = self._boosting.learning_rate * self._tree(self._sums(term, cells))
            term.table[...] += step
            self._log_odds += step.ravel()[cells]
        return terms

    def gain(self, term: Term) -> float:
        hist = self._sums(term, term.cells(self._values))
        return float((hist[0] * self._tree(hist)).sum())

    def _sums(self, term: Term, cells: np.ndarray) -> np.ndarray:
        probs = _sigmoid(self._log_odds)
        row_stats = self._labels - probs, probs * (1 - probs)
        return np.array(
            [
                np.bincount(cells, stat, term.table.size).reshape(term.table.shape)
                for stat in row_stats
            ]
        )

    def _tree(self, hist: np.ndarray) -> np.ndarray:
        """Fit a tree to the histogram and return each cell's leaf value."""
        return (
            self._intervals(hist, self._boosting.tree_depth)
            if hist.ndim == 2
            else self._quadrants(hist)
        )

    def _intervals(self, hist: np.ndarray, depth: int) -> np.ndarray:
        """Fit a single-feature tree, greedily choosing the best split at each node."""
        left_sums = hist.cumsum(axis=1)
        gains = self._worth(left_sums) + self._worth(left_sums[:, -1:] - left_sums)
        if not depth or gains.max() <= gains[-1]:
            return self._leaf(hist)
        return np.concatenate(
            [
                self._intervals(child, depth - 1)
                for child in np.split(hist, [gains.argmax() + 1], 1)
            ]
        )

    def _quadrants(self, hist: np.ndarray) -> np.ndarray:
        """Fit a two-feature tree with one split per feature. Splits are chosen jointly, as neither may help alone."""
        prefix = hist.cumsum(axis=1).cumsum(axis=2)
        top = prefix[:, :, -1:]
        left = prefix[:, -1:, :]
        total = prefix[:, -1:, -1:]
        gains = sum(
            map(
                self._worth,
                (prefix, top - prefix, left - prefix, total - top - left + prefix),
            )
        )
        row, column = np.unravel_index(gains.argmax(), gains.shape)
        halves = np.split(hist, [row + 1], 1)
        return np.block(
            [
                [self._leaf(quadrant) for quadrant in np.split(half, [column + 1], 2)]
                for half in halves
            ]
        )

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + self._boosting.damping)

    def _leaf(self, hist: np.ndarray) -> np.ndarray:
        return np.full(
            hist.shape[1:], hist[0].sum() / (hist[1].sum() + self._boosting.damping)
        )


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return edges for roughly equal-frequency bins, each at the midpoint of two adjacent distinct values."""
    distinct = np.unique(values)
    lower_idx = np.unique(
        np.searchsorted(
            distinct, np.quantile(values, np.arange(1, bins) / bins, method="lower")
        )
    )
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
