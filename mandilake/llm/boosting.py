"""Gradient-boosted trees for binary classification with monotonic constraints, which Spark ML's trees lack."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ``trees`` trees of maximum depth ``depth``, using ``bins`` quantile bins per feature."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    min_leaf_rows: int = 5
    ridge: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees stored as parallel node arrays. Leaves point to themselves, so traversal can always run ``depth`` steps."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of ``features``, vectorised across rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                feature_values <= self.threshold[nodes],
                self.left[nodes],
                self.right[nodes],
            )
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    directions: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> TreeEnsemble:
    """Fit an ensemble using Newton steps on the logistic loss. With no training rows, it always predicts 0.5.

    ``directions`` sets each feature's monotonic constraint: 1 for non-decreasing, -1 for non-increasing, 0 for none.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, directions, settings)
    margin = np.full(len(labels), bias)
    roots = []
    for _ in range(settings.trees):
        probabilities = sigmoid(margin)
        roots.append(
            builder.grow(
                labels - probabilities, probabilities * (1 - probabilities), margin
            )
        )
    return TreeEnsemble(
        bias, settings.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )


class _TreeBuilder:
    """Histogram-based tree builder that stores nodes as (feature, threshold, left, right, value)."""

    def __init__(
        self, features: np.ndarray, directions: np.ndarray, settings: BoostingSettings
    ):
        self.settings = settings
        self.directions = directions
        self.cuts = [_bin_thresholds(column, settings.bins) for column in features.T]
        self.binned = np.column_stack(
            [cuts.searchsorted(column) for cuts, column in zip(self.cuts, features.T)]
        )
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def grow(
        self, residual: np.ndarray, hessian: np.ndarray, margin: np.ndarray
    ) -> int:
        """Build one tree, add its predictions to ``margin`` in place and return its root index."""

        def build_node(
            rows: np.ndarray, depth: int, value: float, low: float, high: float
        ) -> int:
            split = (
                self._best_split(rows, residual[rows], hessian[rows], value, low, high)
                if depth
                else None
            )
            if split is None:
                leaf_value = self.settings.learning_rate * value
                margin[rows] += leaf_value
                self.nodes.append(
                    (0, 0.0, len(self.nodes), len(self.nodes), leaf_value)
                )
                return len(self.nodes) - 1
            feature, split_bin, left_value, right_value = split
            # Bound both subtrees of a constrained split at the midpoint of their values to keep the tree monotonic.
            midpoint = (left_value + right_value) / 2
            lower_range = (low, midpoint)
            upper_range = (midpoint, high)
            full_range = (low, high)
            left_range, right_range = {
                1: (lower_range, upper_range),
                -1: (upper_range, lower_range),
                0: (full_range, full_range),
            }[self.directions[feature]]
            left_mask = self.binned[rows, feature] <= split_bin
            left = build_node(rows[left_mask], depth - 1, left_value, *left_range)
            right = build_node(rows[~left_mask], depth - 1, right_value, *right_range)
            self.nodes.append(
                (feature, self.cuts[feature][split_bin], left, right, 0.0)
            )
            return len(self.nodes) - 1

        root_value = residual.sum() / (hessian.sum() + self.settings.ridge)
        return build_node(
            np.arange(len(residual)), self.settings.depth, root_value, -np.inf, np.inf
        )

    def _best_split(
        self,
        rows: np.ndarray,
        residual: np.ndarray,
        hessian: np.ndarray,
        value: float,
        low: float,
        high: float,
    ) -> tuple[int, int, float, float] | None:
        """Return (feature, bin, left value, right value) for the best valid split, or None if none reduces the loss."""
        num_features = len(self.cuts)
        bins = self.settings.bins
        ridge = self.settings.ridge
        bin_indices = (self.binned[rows] + bins * np.arange(num_features)).ravel()

        def sum_per_child(weights: np.ndarray) -> np.ndarray:
            left = (
                np.bincount(
                    bin_indices, weights.repeat(num_features), num_features * bins
                )
                .reshape(num_features, bins)
                .cumsum(axis=1)
            )
            return np.stack([left, weights.sum() - left])

        residual_sums = sum_per_child(residual)
        hessian_sums = sum_per_child(hessian) + ridge
        counts = sum_per_child(np.ones(len(rows)))
        values = np.clip(residual_sums / hessian_sums, low, high)
        parent_score = 2 * residual.sum() * value - (hessian.sum() + ridge) * value**2
        gain = (2 * residual_sums * values - hessian_sums * values**2).sum(
            axis=0
        ) - parent_score
        gain[counts.min(axis=0) < self.settings.min_leaf_rows] = 0
        gain[self.directions[:, None] * (values[1] - values[0]) < 0] = 0
        feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (int(feature), int(split_bin), *values[:, feature, split_bin])
            if gain[feature, split_bin] > 1e-9
            else None
        )


def _bin_thresholds(column: np.ndarray, bins: int) -> np.ndarray:
    """Return fewer than ``bins`` midpoints between adjacent distinct values, at quantiles and the widest gaps."""
    values = np.unique(column)
    gaps = np.diff(values)
    if len(gaps) < bins:
        return values[:-1] + gaps / 2
    widest_gap_indices = np.argsort(gaps, kind="stable")[len(gaps) - bins // 8 :]
    quantile_indices = np.linspace(
        0, len(gaps) - 1, bins - 1 - len(widest_gap_indices)
    ).astype(int)
    selected_indices = np.union1d(widest_gap_indices, quantile_indices)
    return values[selected_indices] + gaps[selected_indices] / 2
