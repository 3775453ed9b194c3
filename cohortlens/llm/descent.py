"""Gradient descent for the small linear classifiers."""

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    n_steps: int,
    learning_rate: float,
    damping: float = 1e-6,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run ``n_steps`` of Adam with linear learning rate decay and return the weights.

    Weights are clipped to a minimum of ``floor``. ``damping`` is Adam's epsilon: a weight whose
    gradient stays below it is updated only slowly.
    """
    weights = initial_weights
    m = np.zeros_like(initial_weights)
    v = np.zeros_like(initial_weights)
    for step in range(1, n_steps + 1):
        grad = gradient_fn(weights)
        m += 0.1 * (grad - m)
        v += 0.01 * (grad**2 - v)
        update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + damping)
        weights = np.maximum(
            weights - learning_rate * (1 - (step - 1) / n_steps) * update, floor
        )
    return weights
