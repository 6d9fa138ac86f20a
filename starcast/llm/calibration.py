"""Probability calibration of raw model scores using held-out examples."""

from __future__ import annotations

import numpy as np

TEMPERATURES = np.geomspace(0.05, 20, 121)


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute a numerically stable softmax along ``axis``."""
    weights = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return weights / weights.sum(axis=axis, keepdims=True)


def sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the softmax temperature that minimises negative log-likelihood (Guo et al., ICML 2017)."""

    def compute_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - scaled[np.arange(len(labels)), labels]
        ).sum()

    return float(min(TEMPERATURES, key=compute_loss))


def fit_sigmoid(
    margins: np.ndarray, is_positive: np.ndarray, n_iterations: int = 2000
) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept that map margins to log odds (Platt, 1999).

    Label smoothing keeps the slope finite when the classes are separable. Each iteration minimises a quadratic upper
    bound on the loss, so updates cannot overshoot.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    update_matrix = 4 * np.linalg.pinv(design_matrix)
    coefficients = np.zeros(2)
    for _ in range(n_iterations):
        coefficients += update_matrix @ (
            targets - sigmoid(design_matrix @ coefficients)
        )
    return float(coefficients[0]), float(coefficients[1])
