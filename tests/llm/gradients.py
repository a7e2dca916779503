"""Helpers for checking analytic gradients against finite differences."""

import numpy as np
import pytest

from meteo_spark.llm.adam import RowGradient


def random_weights_like(weights):
    """Return random double-precision weights with the same shapes as ``weights``."""
    rng = np.random.default_rng(1)
    return {name: rng.normal(0, 0.4, array.shape) for name, array in weights.items()}


def assert_gradients_match(weights, gradients, loss_fn):
    assert gradients.keys() == weights.keys()
    for name, gradient in gradients.items():
        rows, values = (
            gradient if isinstance(gradient, RowGradient) else (..., gradient)
        )
        step = np.random.default_rng(2).normal(0, 1e-6, weights[name].shape)
        loss_delta = loss_fn(weights | {name: weights[name] + step}) - loss_fn(
            weights | {name: weights[name] - step}
        )
        assert 2 * (values * step[rows]).sum() == pytest.approx(
            loss_delta, rel=1e-4
        ), name
