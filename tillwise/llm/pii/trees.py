"""Gradient-boosted classification trees over small integer features, compiled to a SQL expression."""

import numpy as np

from tillwise.llm.classifiers import sigmoid

# Split thresholds are below this value; all larger feature values are clipped into the last bin.
NUM_BINS = 72
LEARNING_RATE = 0.4
L2_REGULARIZATION = 1.0
MIN_GAIN = 0.3


def _grow_tree(
    features: np.ndarray,
    grad: np.ndarray,
    hess: np.ndarray,
    row_indices: np.ndarray,
    max_depth: int,
    margins: np.ndarray,
) -> str:
    """Fit one Newton boosting tree on ``row_indices`` and return its SQL. Adds leaf values to ``margins`` in place."""
    total_grad = grad[row_indices].sum()
    total_hess = hess[row_indices].sum()
    if max_depth:
        num_features = features.shape[1]
        bin_indices = (
            features[row_indices] + NUM_BINS * np.arange(num_features)
        ).ravel()
        left_grad, left_hess = (
            np.bincount(
                bin_indices,
                np.repeat(values[row_indices], num_features),
                NUM_BINS * num_features,
            )
            .reshape(num_features, NUM_BINS)
            .cumsum(axis=1)
            for values in (grad, hess)
        )
        right_gain = (total_grad - left_grad) ** 2 / (
            total_hess - left_hess + L2_REGULARIZATION
        )
        gain = (
            left_grad**2 / (left_hess + L2_REGULARIZATION)
            + right_gain
            - total_grad**2 / (total_hess + L2_REGULARIZATION)
        )
        if gain.max() >= MIN_GAIN:
            feature_index, threshold = divmod(int(gain.argmax()), NUM_BINS)
            left_mask = features[row_indices, feature_index] <= threshold
            child_indices = row_indices[left_mask], row_indices[~left_mask]
            left_sql, right_sql = (
                _grow_tree(features, grad, hess, indices, max_depth - 1, margins)
                for indices in child_indices
            )
            return f"if({{features}}[{feature_index}] <= {threshold}, {left_sql}, {right_sql})"
    leaf_value = round(
        -LEARNING_RATE * total_grad / (total_hess + L2_REGULARIZATION), 4
    )
    margins[row_indices] += leaf_value
    return f"{leaf_value:.4f}D"


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    num_trees: int,
    max_depth: int,
) -> tuple[str, np.ndarray]:
    """Fit boosted trees with logistic loss on the rows selected by ``train_mask``.

    Returns the margin SQL, with a ``{features}`` placeholder for the feature array, and the margin of every row.
    """
    features, margins, tree_exprs = (
        np.minimum(features, NUM_BINS - 1),
        np.zeros(len(features)),
        [],
    )
    for _ in range(num_trees):
        probabilities = sigmoid(margins)
        grad = (probabilities - labels) * train_mask
        hess = probabilities * (1 - probabilities) * train_mask
        tree_exprs.append(
            _grow_tree(
                features, grad, hess, np.arange(len(features)), max_depth, margins
            )
        )
    return (
        f"aggregate(array({', '.join(tree_exprs)}), 0D, (total, step) -> total + step)",
        margins,
    )
