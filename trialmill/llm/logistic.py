"""Logistic regression on a small number of dense features, used for score calibration."""

import numpy as np

_MAX_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float) -> np.ndarray:
    """Return the coefficients that minimise L2-regularised log loss, using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + ridge * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + ridge * weights
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
