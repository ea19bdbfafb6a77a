"""Gradient descent for small models trained on a sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def descend(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    num_steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Minimise an objective with Adam (Kingma and Ba, 2015), decaying the learning rate to zero."""
    weights = initial_weights.astype(np.float64)
    m = 0.0
    v = 0.0
    for step in range(1, num_steps + 1):
        grad = gradient_fn(weights)
        m = 0.9 * m + 0.1 * grad
        v = 0.999 * v + 0.001 * grad**2
        direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        weights -= learning_rate * (1 - step / num_steps) * direction
    return weights
