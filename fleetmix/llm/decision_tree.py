"""A binary decision tree classifier for numeric features, using Gini impurity (CART)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A tree node: either a leaf that predicts `verdict`, or a split on `feature <= threshold`."""

    verdict: bool
    feature: int = -1
    threshold: float = 0.0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted label for each row."""
        predictions = np.full(len(features), self.verdict)
        if self.low and len(features):
            is_low = features[:, self.feature] <= self.threshold
            predictions[is_low] = self.low.predict(features[is_low])
            predictions[~is_low] = self.high.predict(features[~is_low])
        return predictions


def fit_decision_tree(
    features: np.ndarray, labels: np.ndarray, depth: int, min_leaf: int
) -> Tree:
    """Fit a tree to Boolean labels, with max depth `depth` and at least `min_leaf` rows per leaf."""
    majority_label = bool(2 * labels.sum() >= len(labels))
    if not depth or labels.all() or not labels.any():
        return Tree(majority_label)
    splits = [_find_best_split(column, labels, min_leaf) for column in features.T]
    feature = int(np.argmin([impurity for impurity, _ in splits]))
    impurity, threshold = splits[feature]
    if impurity == np.inf:
        return Tree(majority_label)
    is_low = features[:, feature] <= threshold
    low, high = (
        fit_decision_tree(features[mask], labels[mask], depth - 1, min_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Tree(majority_label, feature, threshold, low, high)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the weighted Gini impurity and threshold of the best split on `values`."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    n_low = np.arange(1, len(values))
    n_low_true = np.cumsum(labels[order])[:-1]
    n_high = len(values) - n_low
    n_high_true = labels.sum() - n_low_true
    impurity = n_low_true * (1 - n_low_true / n_low) + n_high_true * (
        1 - n_high_true / n_high
    )
    impurity[(values[1:] == values[:-1]) | (np.minimum(n_low, n_high) < min_leaf)] = (
        np.inf
    )
    best_index = impurity.argmin()
    return impurity[best_index], float(values[best_index] + values[best_index + 1]) / 2
