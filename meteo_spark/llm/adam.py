"""The Adam optimiser (Kingma and Ba, 2015), which updates named weight arrays in place."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class RowGradient(NamedTuple):
    """A sparse gradient for the unique ``rows`` of a large weight array; other rows are not updated."""

    rows: np.ndarray
    values: np.ndarray


class Adam:
    """An optimiser that tracks first and second moment estimates of each weight's gradient."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *array.shape), array.dtype)
            for name, array in weights.items()
        }

    def step(
        self, gradients: Mapping[str, np.ndarray | RowGradient], learning_rate: float
    ) -> None:
        """Apply one update, changing each weight by at most about ``learning_rate``."""
        self._steps += 1
        step_size = (
            learning_rate
            * (1 - _SQUARE_DECAY**self._steps) ** 0.5
            / (1 - _MEAN_DECAY**self._steps)
        )
        for name, gradient in gradients.items():
            rows, values = (
                gradient if isinstance(gradient, RowGradient) else (..., gradient)
            )
            first_moments, second_moments = self._moments[name]
            first_moments[rows] = mean = (
                _MEAN_DECAY * first_moments[rows] + (1 - _MEAN_DECAY) * values
            )
            second_moments[rows] = mean_square = (
                _SQUARE_DECAY * second_moments[rows] + (1 - _SQUARE_DECAY) * values**2
            )
            self._weights[name][rows] -= (
                step_size * mean / (np.sqrt(mean_square) + 1e-6)
            )
