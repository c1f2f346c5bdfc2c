"""Gradient-boosted trees with monotonic constraints, which Spark MLlib does not support."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Maximum number of quantile bins per feature.
NUM_BINS = 64
# The L2 penalty on leaf values.
L2_PENALTY = 1.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble in flat node arrays. Leaves point to themselves for fixed-depth traversal."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 per row, traversing all trees level by level."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class GradientBoosting:
    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    min_leaf_rows: int = 3

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> Forest:
        """Fit 0/1 labels with Newton steps on the logistic loss. An empty dataset predicts 0.5.

        Args:
            constraints: monotonicity per feature: 1 (non-decreasing), -1 (non-increasing), 0 (none).
        """
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        builder = _TreeBuilder(self, features, np.array(constraints), bias)
        roots = [builder.add_tree(labels) for _ in range(self.trees)]
        return Forest(
            bias, self.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
        )


class _TreeBuilder:
    def __init__(
        self,
        settings: GradientBoosting,
        features: np.ndarray,
        constraints: np.ndarray,
        bias: float,
    ) -> None:
        self.settings = settings
        self.features = features
        self.trends = constraints
        ranks = [np.sort(column).searchsorted(column) for column in features.T]
        self.bins = np.array(ranks).T * NUM_BINS // max(len(features), 1)
        self.margins = np.full(len(features), bias)
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def add_tree(self, labels: np.ndarray) -> int:
        probs = _sigmoid(self.margins)
        grad_stats = np.array(
            [probs - labels, probs * (1 - probs), np.ones(len(labels))]
        )
        return self._grow(
            np.arange(len(labels)), grad_stats, self.settings.depth, (-np.inf, np.inf)
        )

    def _grow(
        self,
        rows: np.ndarray,
        grad_stats: np.ndarray,
        depth: int,
        bounds: tuple[float, float],
    ) -> int:
        """Build the subtree for ``rows``, clipping leaves to ``bounds``, and return its root."""
        split = self._best_split(rows, grad_stats, bounds) if depth else None
        if split is None:
            step, _ = _newton_step(grad_stats[:, rows].sum(axis=1), bounds)
            value = self.settings.learning_rate * step
            self.margins[rows] += value
            self.nodes.append((0, np.inf, len(self.nodes), len(self.nodes), value))
            return len(self.nodes) - 1

        feature, split_bin, midpoint = split
        left_mask = self.bins[rows, feature] <= split_bin
        values = self.features[rows, feature]
        threshold = (values[left_mask].max() + values[~left_mask].min()) / 2
        # Enforce monotonicity by bounding the leaf values of both subtrees at the midpoint.
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
            self.trends[feature]
        ]
        left = self._grow(rows[left_mask], grad_stats, depth - 1, child_bounds[0])
        right = self._grow(rows[~left_mask], grad_stats, depth - 1, child_bounds[1])
        self.nodes.append((feature, threshold, left, right, 0.0))
        return len(self.nodes) - 1

    def _best_split(
        self, rows: np.ndarray, grad_stats: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, midpoint of child values), if any."""
        n_features = len(self.trends)
        flat_bins = (self.bins[rows] + NUM_BINS * np.arange(n_features)).ravel()
        histograms = [
            np.bincount(flat_bins, stat.repeat(n_features), NUM_BINS * n_features)
            for stat in grad_stats[:, rows]
        ]
        left = np.reshape(histograms, (3, n_features, NUM_BINS)).cumsum(axis=2)
        total = left[:, :, -1:]
        right = total - left
        (left_step, left_loss), (right_step, right_loss), (_, parent_loss) = (
            _newton_step(grad_sums, bounds) for grad_sums in (left, right, total)
        )
        is_valid = self.trends[:, None] * (right_step - left_step) >= 0
        is_valid &= np.minimum(left[2], right[2]) >= self.settings.min_leaf_rows
        gains = np.where(is_valid, parent_loss - left_loss - right_loss, 0)
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] <= 1e-9:
            return None
        return int(best[0]), int(best[1]), (left_step[best] + right_step[best]) / 2


def _newton_step(
    grad_sums: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within ``bounds`` and the resulting change in loss."""
    gradient = grad_sums[0]
    hessian = grad_sums[1] + L2_PENALTY
    step = np.clip(-gradient / hessian, *bounds)
    return step, gradient * step + hessian * step**2 / 2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
