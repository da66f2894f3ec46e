"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    bins: int = 128
    least_leaf_rows: int = 2
    least_gain: float = 0.25
    ridge: float = 1.0


@dataclass(frozen=True)
class Forest:
    """Node arrays for all trees. A row goes to ``children[node, 1]`` if its ``feature`` exceeds the ``threshold``.

    Leaves point to themselves, so traversal is vectorized over all rows and trees, one level per iteration.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row, or 0.5 if there are no trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.children[nodes, goes_right.view(np.int8)]
        return _sigmoid(self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit the ensemble by Newton boosting on the logistic loss, with balanced class weights.

    ``constraints`` holds one monotonic constraint per feature: the probability is non-decreasing for +1,
    non-increasing for -1 and unconstrained for 0. No trees are fitted unless both classes are present.
    """
    grower = _TreeGrower(features, constraints, settings)
    class_counts = np.bincount(labels, minlength=2)
    margins = np.zeros(len(labels))
    for _ in range(settings.trees if class_counts.all() else 0):
        weights = len(labels) / (2 * class_counts[labels])
        predicted = _sigmoid(margins)
        updates = grower.add_tree(
            weights * (predicted - labels), weights * predicted * (1 - predicted)
        )
        if updates is None:
            break
        margins += updates
    return grower.forest()


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


class _Split(NamedTuple):
    feature: int
    last_left_bin: int
    middle_value: float


class _TreeGrower:
    """Grows trees from histograms of binned features and collects their nodes."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, settings: BoostingSettings
    ) -> None:
        self._directions = constraints
        self._settings = settings
        self._cuts = [
            _get_candidate_thresholds(column, settings.bins) for column in features.T
        ]
        self._bins = np.column_stack(
            [
                np.searchsorted(cuts, column)
                for cuts, column in zip(self._cuts, features.T)
            ]
        )
        self._roots: list[int] = []
        self._nodes: list[tuple[int, float, int, int, float]] = []

    def add_tree(
        self, gradients: np.ndarray, hessians: np.ndarray
    ) -> np.ndarray | None:
        """Add a tree and return each row's margin update. If no split has enough gain, add nothing and return None."""
        stats = np.stack([gradients, hessians, np.ones(len(gradients))])
        updates = np.zeros(len(gradients))
        root = self._grow(
            np.arange(len(gradients)),
            stats,
            self._settings.depth,
            (-np.inf, np.inf),
            updates,
        )
        if root == len(self._nodes) - 1:
            self._nodes.pop()
            return None
        self._roots.append(root)
        return updates

    def forest(self) -> Forest:
        nodes = np.array(self._nodes).reshape(-1, 5)
        feature = nodes[:, 0].astype(int)
        children = nodes[:, 2:4].astype(int)
        return Forest(
            np.array(self._roots, int),
            feature,
            nodes[:, 1],
            children,
            nodes[:, 4],
            self._settings.depth,
        )

    def _grow(
        self,
        rows: np.ndarray,
        stats: np.ndarray,
        depth: int,
        bounds: tuple[float, float],
        updates: np.ndarray,
    ) -> int:
        """Grow the subtree for ``rows``, with unscaled leaf values clipped to ``bounds``, and return its root index."""
        node = len(self._nodes)
        updates[rows] = value = (
            self._settings.learning_rate
            * self._leaf(stats[:, rows].sum(axis=1), bounds)[0]
        )
        self._nodes.append((0, np.inf, node, node, value))
        if depth and (split := self._best_split(rows, stats, bounds)):
            lower = (bounds[0], split.middle_value)
            upper = (split.middle_value, bounds[1])
            child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
                self._directions[split.feature]
            ]
            goes_left = self._bins[rows, split.feature] <= split.last_left_bin
            left = self._grow(
                rows[goes_left], stats, depth - 1, child_bounds[0], updates
            )
            right = self._grow(
                rows[~goes_left], stats, depth - 1, child_bounds[1], updates
            )
            self._nodes[node] = (
                split.feature,
                self._cuts[split.feature][split.last_left_bin],
                left,
                right,
                value,
            )
        return node

    def _best_split(
        self, rows: np.ndarray, stats: np.ndarray, bounds: tuple[float, float]
    ) -> _Split | None:
        num_bins = self._settings.bins
        num_features = len(self._cuts)
        flat_bins = (self._bins[rows] + num_bins * np.arange(num_features)).ravel()
        histograms = [
            np.bincount(
                flat_bins, np.repeat(values, num_features), num_features * num_bins
            )
            for values in stats[:, rows]
        ]
        left = np.reshape(histograms, (-1, num_features, num_bins)).cumsum(axis=2)
        parent = left[:, :, -1:]
        (left_value, left_gain), (right_value, right_gain) = self._leaf(
            left, bounds
        ), self._leaf(parent - left, bounds)
        meets_min_rows = (
            np.minimum(left[2], parent[2] - left[2]) >= self._settings.least_leaf_rows
        )
        is_monotonic = self._directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(
            meets_min_rows & is_monotonic,
            left_gain + right_gain - self._leaf(parent, bounds)[1],
            0,
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] < self._settings.least_gain:
            return None
        return _Split(*best, (left_value[best] + right_value[best]) / 2)

    def _leaf(
        self, sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within ``bounds`` and its loss reduction, given gradient and hessian sums."""
        gradient = sums[0]
        regularized_hessian = sums[1] + self._settings.ridge
        value = np.clip(-gradient / regularized_hessian, *bounds)
        return value, -(gradient * value + regularized_hessian * value**2 / 2)


def _get_candidate_thresholds(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return fewer than ``num_bins`` midpoints between distinct values, at evenly spaced ranks and the widest gaps."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    widest_gaps = np.argsort(np.diff(values))[-(num_bins // 4) :]
    return midpoints[
        np.union1d(
            np.linspace(0, len(midpoints) - 1, num_bins - 1 - len(widest_gaps)).astype(
                int
            ),
            widest_gaps,
        )
    ]
