"""Two small linear classifiers, fitted by Newton's method. Each returns its weights and bias."""

import numpy as np

_MAX_STEPS = 50
_BLOCK_ROWS = 2048


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a support vector machine with squared hinge loss (Keerthi and DeCoste, JMLR 2005)."""
    signs = np.where(labels, 1, -1).astype(features.dtype)
    weights, margins = np.zeros(features.shape[1] + 1), np.zeros(len(features))
    for _ in range(_MAX_STEPS):
        support_indices = np.flatnonzero(signs * margins < 1)
        hessian = np.eye(len(weights)) / cost
        rhs = np.zeros(len(weights))
        for block in np.array_split(
            support_indices, len(support_indices) // _BLOCK_ROWS + 1
        ):
            design = _with_bias(features[block])
            hessian += design.T @ design
            rhs += design.T @ signs[block]
        direction = np.linalg.solve(hessian, rhs) - weights
        margin_delta = features @ direction[:-1].astype(features.dtype) + direction[-1]

        def loss(step_size: float) -> float:
            slack = np.maximum(0, 1 - signs * (margins + step_size * margin_delta))
            return np.sum((weights + step_size * direction) ** 2) + cost * slack @ slack

        step_size = min(0.5 ** np.arange(8), key=loss)
        if loss(step_size) > (1 - 1e-3) * loss(0):
            break
        weights, margins = (
            weights + step_size * direction,
            margins + step_size * margin_delta,
        )
    return weights[:-1], float(weights[-1])


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression model with L2 regularization."""
    design = _with_bias(features)
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + np.eye(
            len(weights)
        ) / cost
        direction = np.linalg.solve(
            hessian, design.T @ (labels - probs) - weights / cost
        )
        weights += direction / max(1, np.abs(direction).max())
    return weights[:-1], float(weights[-1])


def _with_bias(features: np.ndarray) -> np.ndarray:
    return np.pad(features, ((0, 0), (0, 1)), constant_values=1)
