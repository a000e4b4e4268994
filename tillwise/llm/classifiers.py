"""Convex solvers for size-limited training samples: a linear support vector machine and Platt scaling."""

import numpy as np

MAX_NEWTON_ITERATIONS = 100
ROWS_PER_CHUNK = 2048


def _minimize(loss, newton_step, initial_params: np.ndarray) -> np.ndarray:
    """Minimize ``loss`` with Newton's method, halving any step that would increase the loss."""
    params = initial_params
    current_loss = loss(initial_params)
    for _ in range(MAX_NEWTON_ITERATIONS):
        step = newton_step(params)
        while (new_loss := loss(params - step)) > current_loss:
            step = step / 2
        if current_loss - new_loss <= 1e-9 * abs(current_loss):
            return params - step
        params, current_loss = params - step, new_loss
    raise ArithmeticError(f"No convergence in {MAX_NEWTON_ITERATIONS} Newton steps")


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear support vector machine with squared hinge loss and return its weights and bias."""
    labels = np.where(is_positive, 1.0, -1.0)

    def compute_slack(params: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - labels * (features @ params[:-1].astype(features.dtype) + params[-1]), 0
        )

    def newton_step(params: np.ndarray) -> np.ndarray:
        slack = compute_slack(params)
        gradient = params.copy()
        hessian = np.eye(len(params))
        for indices in np.array_split(
            np.flatnonzero(slack), 1 + len(features) // ROWS_PER_CHUNK
        ):
            support_vectors = np.pad(
                features[indices], ((0, 0), (0, 1)), constant_values=1
            )
            gradient -= (
                2
                * cost
                * (
                    (labels * slack)[indices].astype(support_vectors.dtype)
                    @ support_vectors
                )
            )
            hessian += 2 * cost * (support_vectors.T @ support_vectors)
        return np.linalg.solve(hessian, gradient)

    params = _minimize(
        lambda p: p @ p / 2 + cost * np.sum(compute_slack(p) ** 2),
        newton_step,
        np.zeros(features.shape[1] + 1),
    )
    return params[:-1], float(params[-1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_platt(scores: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to log odds. Platt's label smoothing keeps both finite."""
    design = np.column_stack([scores, np.ones(len(scores))])
    target = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )

    def newton_step(params: np.ndarray) -> np.ndarray:
        probabilities = sigmoid(design @ params)
        hessian = (design.T * (probabilities * (1 - probabilities))) @ design
        return np.linalg.solve(
            hessian + 1e-9 * np.eye(2), design.T @ (probabilities - target)
        )

    def loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, design @ params) - target * (design @ params))

    slope, intercept = _minimize(loss, newton_step, np.zeros(2))
    return float(slope), float(intercept)
