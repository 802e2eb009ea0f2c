"""Numerical helpers for the classifiers."""

from collections.abc import Callable, Sequence

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def adam(
    params: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    learning_rates: Sequence[float | np.ndarray],
    num_steps: int,
) -> None:
    """Update `params` in place with Adam (Kingma and Ba, 2015), decaying `learning_rates` linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        lr_scale = (
            (1 - (step - 1) / num_steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, grad, m, v, lr in zip(
            params,
            grad_fn(),
            first_moments,
            second_moments,
            learning_rates,
            strict=True,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param -= lr * lr_scale * m / (np.sqrt(v) + 1e-12)
