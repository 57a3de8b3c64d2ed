"""Brute-force NumPy reference implementations used to validate the Spark models."""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np

from crashlens.design import FEATURES
from tests.comparison import get_expected_rows


@dataclass(frozen=True)
class Split:
    rows: list[dict]
    x: np.ndarray
    y: np.ndarray

    @property
    def balanced_weights(self) -> np.ndarray:
        return 0.5 / np.bincount(self.y)[self.y]


@cache
def load_splits(data_dir: str, table: str) -> tuple[Split, Split]:
    """Load the train and test splits of 'model_table' or 'full_model_table'."""
    rows = get_expected_rows(data_dir, table)

    def build_split(split_name: str) -> Split:
        split_rows = [row for row in rows if row["split"] == split_name]
        x = np.array([row["features"] for row in split_rows]).reshape(-1, len(FEATURES))
        return Split(
            split_rows, x, np.array([row["label"] for row in split_rows], dtype=int)
        )

    return build_split("train"), build_split("test")


def min_expected_accuracy(data_dir: str) -> float:
    """Return the Naive Bayes accuracy on the sample's test set, minus a sampling error margin."""
    predictions = get_expected_rows(data_dir, "naive_bayes_predictions")
    accuracy = np.mean([row["label"] == row["prediction"] for row in predictions])
    return accuracy - 0.02 - 2 / math.sqrt(len(predictions))


def with_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def log_loss(margins, y, weights=None) -> float:
    return np.average(np.logaddexp(0, -(2 * y - 1) * margins), weights=weights)


def hinge_loss(margins, y, weights=None) -> float:
    return np.average(np.maximum(0, 1 - (2 * y - 1) * margins), weights=weights)


def _weighted_solve(design, weights, weighted_targets):
    gram = design.T @ (design * weights[:, None])
    scale = np.sqrt(np.diag(gram)) + (np.diag(gram) == 0)
    return (
        np.linalg.lstsq(
            gram / np.outer(scale, scale), design.T @ weighted_targets / scale
        )[0]
        / scale
    )


def lowest_log_loss(x, y, weights=None) -> float:
    """Return the minimum log loss, found with Newton's method."""
    design, weights = with_intercept(x), np.ones(len(y)) if weights is None else weights
    margins = np.zeros(len(y))
    for _ in range(60):
        p = np.exp(-np.logaddexp(0, -margins))
        step = design @ _weighted_solve(
            design, weights * p * (1 - p), weights * (y - p)
        )
        candidates = [margins + step / 2**halvings for halvings in range(12)]
        margins = min(
            [margins, *candidates],
            key=lambda candidate: log_loss(candidate, y, weights),
        )
    return log_loss(margins, y, weights)


def lowest_hinge_loss(x, y, weights=None) -> float:
    """Return the minimum hinge loss, found with iteratively reweighted least squares."""
    signed_design = with_intercept(x) * (2 * y - 1)[:, None]
    weights = np.ones(len(y)) if weights is None else weights
    coefficients = np.zeros(signed_design.shape[1])
    for _ in range(500):
        slack = np.maximum(np.abs(1 - signed_design @ coefficients), 1e-6)
        coefficients = _weighted_solve(
            signed_design, weights / slack, weights * (1 + 1 / slack)
        )
    return hinge_loss(with_intercept(x) @ coefficients, y, weights)


def fit_entropy_tree(
    x, y, max_depth: int, class_weights=(1.0, 1.0)
) -> dict[int, tuple]:
    """Fit a decision tree by information gain.

    Returns a mapping of node ID to (feature index, threshold, label 0 count, label 1 count).
    The feature index and threshold are None for leaves.
    """
    nodes = {}

    def compute_weight_and_entropy(labels) -> tuple[float, float]:
        weights = np.bincount(labels, minlength=2) * class_weights
        proportions = weights[weights > 0] / weights.sum()
        return (
            weights.sum(),
            -weights.sum() * (proportions * np.log2(proportions)).sum(),
        )

    def grow(node_id: int, x, y) -> None:
        weight, parent_entropy = compute_weight_and_entropy(y)
        gains = {
            (feature_index, value): (
                parent_entropy
                - compute_weight_and_entropy(y[column <= value])[1]
                - compute_weight_and_entropy(y[column > value])[1]
            )
            / weight
            for feature_index, column in enumerate(
                x.T if node_id < 2 ** max_depth else ()
            )
            for value in np.unique(column)[:-1]
        }
        best_gain = max(gains.values(), default=0)
        counts = np.bincount(y, minlength=2).tolist()
        if best_gain <= 1e-9:
            nodes[node_id] = (None, None, *counts)
            return
        feature_index, threshold = min(
            split for split, gain in gains.items() if gain >= best_gain - 1e-12
        )
        nodes[node_id] = (feature_index, threshold, *counts)
        left_mask = x[:, feature_index] <= threshold
        grow(2 * node_id, x[left_mask], y[left_mask])
        grow(2 * node_id + 1, x[~left_mask], y[~left_mask])

    grow(1, x, y)
    return nodes


def tree_accuracy(nodes: dict[int, tuple], split: Split, max_depth: int) -> float:
    def predict(features) -> int:
        node_id = 1
        while nodes[node_id][0] is not None and node_id < 2**max_depth:
            node_id = 2 * node_id + int(features[nodes[node_id][0]] > nodes[node_id][1])
        return int(nodes[node_id][3] > nodes[node_id][2])

    return np.mean(
        [predict(features) == label for features, label in zip(split.x, split.y)]
    )


def assign_clusters(x, centers) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest centre and the squared distance to it."""
    distances = ((x[:, None, :] - np.asarray(centers)[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def update_centers(x, centers) -> np.ndarray:
    assignments, _ = assign_clusters(x, centers)
    return np.array(
        [
            x[assignments == i].mean(axis=0) if i in assignments else center
            for i, center in enumerate(centers)
        ]
    )
