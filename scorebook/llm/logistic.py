"""Low-dimensional logistic regression for calibration and small classifiers."""

import numpy as np

_TOLERANCE = 1e-9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Append an intercept column of ones to the feature matrix."""
    return np.column_stack([features, np.ones(len(features))])


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Return coefficients minimizing the weighted log loss plus a positive ridge penalty, using damped Newton steps."""

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge / 2 * coefficients @ coefficients
        )

    coef = np.zeros(features.shape[1])
    while True:
        probabilities = sigmoid(features @ coef)
        gradient = features.T @ (weights * (probabilities - targets)) + ridge * coef
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features + ridge * np.eye(len(coef))
        step = np.linalg.solve(hessian, gradient)
        prev_loss = compute_loss(coef)
        while (new_loss := compute_loss(coef - step)) > prev_loss:
            step /= 2
        coef -= step
        if not prev_loss - new_loss > _TOLERANCE * prev_loss:
            return coef
