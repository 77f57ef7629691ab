"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    num_steps: int,
    rate: float,
) -> np.ndarray:
    """Minimise an objective with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    weights = initial_weights.astype(np.float64)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - rate * (1 - (step - 1) / num_steps) * direction
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
