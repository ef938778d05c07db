"""Gradient-boosted binary classification trees with monotonic constraints, stored in flat arrays.

A split on a constrained feature is allowed only if its child values follow the required direction.
The midpoint of those values then bounds every descendant leaf, so each tree is monotonic in that
feature, and so is the ensemble.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfrank.llm.training import sigmoid

RISING, FREE, FALLING = 1, 0, -1


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for histogram-based gradient boosting with logistic loss."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    min_leaf_rows: int = 3
    l2_penalty: float = 1.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with all nodes stored in parallel arrays.

    A row moves to node ``left`` if its feature is at most the threshold, else to ``left + 1``. A
    leaf is its own left child and has an infinite threshold, so rows that reach it stay there.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row, vectorized over rows and trees."""
        rows = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                features[rows, self.feature[nodes]] > self.threshold[nodes]
            )
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


class _PendingNode(NamedTuple):
    """An unexpanded node, with its training rows and the bounds on its leaf values."""

    rows: np.ndarray
    depth: int = 0
    low: float = -np.inf
    high: float = np.inf


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit an ensemble on a bounded sample, with one monotonic constraint per feature."""
    edges = [_compute_bin_edges(column, settings.bins) for column in features.T]
    binned = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(edges, features.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(labels), bias)
    roots = []
    nodes = []
    for _ in range(settings.trees):
        probs = sigmoid(logits)
        grower = _TreeGrower(
            binned, labels - probs, probs * (1 - probs), constraints, settings
        )
        roots.append(len(nodes))
        queue = [_PendingNode(np.arange(len(labels)))]
        for node in queue:
            if split := grower.best_split(node):
                feature, split_bin, children = split
                nodes.append(
                    (feature, edges[feature][split_bin], roots[-1] + len(queue), 0.0)
                )
                queue += children
            else:
                value = settings.learning_rate * grower.leaf_value(node)
                logits[node.rows] += value
                nodes.append((0, np.inf, len(nodes), value))
    return Forest(bias, settings.depth, np.array(roots), *map(np.array, zip(*nodes)))


def _compute_bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at quantiles and at the widest gaps."""
    values, counts = np.unique(column, return_counts=True)
    quantile_idx = np.searchsorted(
        counts.cumsum(), np.linspace(0, len(column), bins * 3 // 4)
    )
    edge_idx = np.union1d(quantile_idx, np.argsort(-np.diff(values))[: bins // 4 - 1])
    edge_idx = edge_idx[edge_idx < len(values) - 1]
    return (values[edge_idx] + values[edge_idx + 1]) / 2


@dataclass(frozen=True)
class _TreeGrower:
    """Finds the splits and leaf values of a single tree."""

    binned: np.ndarray
    residuals: np.ndarray
    curvatures: np.ndarray
    directions: Sequence[int]
    settings: BoostingSettings

    def leaf_value(self, node: _PendingNode) -> float:
        """Return the Newton step for the node's rows, clipped to its bounds."""
        sums = (self.residuals[node.rows].sum(), self.curvatures[node.rows].sum())
        return self._step(sums, node)[0]

    def best_split(
        self, node: _PendingNode
    ) -> tuple[int, int, list[_PendingNode]] | None:
        """Return the best split's feature, last left bin and children, or ``None`` for a leaf."""
        if node.depth == self.settings.depth:
            return None
        left = self._histograms(node.rows).cumsum(axis=2)
        total = left[:, :, -1:]
        right = total - left
        (left_value, left_gain), (right_value, right_gain), (_, parent_gain) = (
            self._step(sums, node) for sums in (left, right, total)
        )
        is_monotonic = (
            np.array(self.directions)[:, None] * (right_value - left_value) >= 0
        )
        is_valid = is_monotonic & (
            np.minimum(left[2], right[2]) >= self.settings.min_leaf_rows
        )
        gains = np.where(is_valid, left_gain + right_gain - parent_gain, 0)
        if gains.max() <= 1e-9:
            return None
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        midpoint = (
            left_value[feature, split_bin] + right_value[feature, split_bin]
        ) / 2
        lower = (node.low, midpoint)
        upper = (midpoint, node.high)
        inherited = (node.low, node.high)
        child_bounds = {
            RISING: (lower, upper),
            FALLING: (upper, lower),
            FREE: (inherited, inherited),
        }
        left_mask = self.binned[node.rows, feature] <= split_bin
        sides = zip((left_mask, ~left_mask), child_bounds[self.directions[feature]])
        children = [
            _PendingNode(node.rows[mask], node.depth + 1, *bounds)
            for mask, bounds in sides
        ]
        return feature, split_bin, children

    def _histograms(self, rows: np.ndarray) -> np.ndarray:
        """Sum the residuals, Hessians and row counts per feature and bin."""
        n_features = self.binned.shape[1]
        bins = self.settings.bins
        flat_idx = (self.binned[rows] + np.arange(n_features) * bins).ravel()
        weights = (
            self.residuals[rows].repeat(n_features),
            self.curvatures[rows].repeat(n_features),
            None,
        )
        sums = [np.bincount(flat_idx, weight, n_features * bins) for weight in weights]
        return np.reshape(sums, (3, n_features, bins))

    def _step(self, sums: Sequence, node: _PendingNode) -> tuple:
        """Return the optimal value within the node's bounds and the resulting loss reduction."""
        residual = sums[0]
        hessian = sums[1] + self.settings.l2_penalty
        value = np.clip(residual / hessian, node.low, node.high)
        return value, residual * value - hessian * value**2 / 2
