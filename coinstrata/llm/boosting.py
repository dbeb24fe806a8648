"""Gradient-boosted trees for binary classification, fitted on a bounded sample and scored in plain SQL."""

from dataclasses import dataclass

import numpy as np

from coinstrata.llm.recurrent import sigmoid

_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.05


@dataclass(frozen=True)
class Split:
    """A tree node that routes rows with a feature value <= ``limit`` to ``low``. A leaf is its margin contribution."""

    feature: int
    limit: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble where P(class 1) = sigmoid(``slope`` * sum of tree outputs + ``intercept``)."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        tree_count: int = 40,
        max_depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit the ensemble. Each tree takes a Newton step on the logistic loss of the preceding trees."""
        feature_bins = [np.unique(column, return_inverse=True) for column in features.T]
        margins, trees = np.zeros(len(labels)), []
        for _ in range(tree_count):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(
                    feature_bins,
                    np.arange(len(labels)),
                    probs - labels,
                    probs * (1 - probs),
                    max_depth,
                    learning_rate,
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy with slope and intercept fitted on held-out rows using Platt scaling (Platt, 1999)."""
        positives = labels.sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
        )
        inputs = np.stack([self.margins(features), np.ones(len(labels))], axis=1)
        prior_coefs = np.array([1.0, 0.0])
        coefs = prior_coefs.copy()
        for _ in range(100):
            probs = sigmoid(inputs @ coefs)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(2)
            coefs -= 0.3 * np.linalg.solve(
                hessian, inputs.T @ (probs - targets) + coefs - prior_coefs
            )
        return BoostedTrees(self.trees, *coefs.tolist())

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.margins(features) + self.intercept)

    def sql(self, features: str) -> str:
        """Build a SQL expression for the class 1 probability over the array named by ``features``."""
        margin = " + ".join(_tree_to_sql(tree, features) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope}D * ({margin}) + {self.intercept}D)))"


def find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, beta: float
) -> float:
    """Return the threshold that maximizes the F-beta score. Ties go to the threshold closest to 0.5."""
    unique_probs = np.unique(probabilities)
    thresholds = np.append(0.5, (unique_probs[1:] + unique_probs[:-1]) / 2)
    predicted_positives = len(labels) - np.searchsorted(
        np.sort(probabilities), thresholds
    )
    true_positives = labels.sum() - np.searchsorted(
        np.sort(probabilities[labels]), thresholds
    )
    scores = true_positives / np.maximum(
        beta**2 * labels.sum() + predicted_positives, 1
    )
    return float(thresholds[np.lexsort((np.abs(thresholds - 0.5), -scores))[0]])


def _grow_tree(
    feature_bins: list,
    rows: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    grad_sum = gradients[rows].sum()
    hess_sum = hessians[rows].sum()
    best_score = grad_sum**2 / (hess_sum + _L2_REGULARIZATION) + _MIN_GAIN
    best_split = None
    for feature, (values, bin_ids) in enumerate(
        feature_bins if max_depth and len(rows) else []
    ):
        left_grad = np.cumsum(np.bincount(bin_ids[rows], gradients[rows], len(values)))
        left_hess = np.cumsum(np.bincount(bin_ids[rows], hessians[rows], len(values)))
        split_scores = left_grad**2 / (left_hess + _L2_REGULARIZATION)
        split_scores += (grad_sum - left_grad) ** 2 / (
            hess_sum - left_hess + _L2_REGULARIZATION
        )
        if split_scores.max() > best_score:
            best_score = split_scores.max()
            best_split = (feature, split_scores.argmax())
    if best_split is None:
        return float(-learning_rate * grad_sum / (hess_sum + _L2_REGULARIZATION))
    feature, split_bin = best_split
    values, bin_ids = feature_bins[feature]
    left_mask = bin_ids[rows] <= split_bin
    children = (
        _grow_tree(
            feature_bins, rows[mask], gradients, hessians, max_depth - 1, learning_rate
        )
        for mask in (left_mask, ~left_mask)
    )
    return Split(feature, float(values[split_bin]), *children)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    return np.where(
        features[:, tree.feature] <= tree.limit,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )


def _tree_to_sql(tree: Split | float, features: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree}D"
    left_sql = _tree_to_sql(tree.low, features)
    right_sql = _tree_to_sql(tree.high, features)
    return f"if({features}[{tree.feature}] <= {tree.limit}D, {left_sql}, {right_sql})"
