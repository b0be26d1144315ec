"""Gradient descent for the small classifiers, which are fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np


def minimize_proximal_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    num_steps: int,
    rate: float,
    l1_penalty: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Minimize a loss with proximal Adam and L1 regularization of strength `l1_penalty`."""
    params = initial_params.astype(float)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, num_steps + 1):
        grad = grad_fn(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad * grad - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3
        step_size = rate * (1 - (step - 1) / num_steps) / scale
        updated = params - step_size * first_moment / (1 - 0.9**step)
        params = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1_penalty, 0
        )
    return params
