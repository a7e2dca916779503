"""A bidirectional LSTM in NumPy that outputs one logit per time step, with forward and backward passes.

Sequences are concatenated along the rows of a matrix. They are processed as a packed batch, longest
first and without padding, and both directions share each matrix multiplication.
"""

from collections.abc import Iterable

import numpy as np

from meteo_spark.llm.adam import Weights
from meteo_spark.llm.words import parent_indices, concat_ranges


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(n_features: int, width: int, seed: int) -> Weights:
    """Initialise an input layer, one LSTM per direction with forget gate bias 1, and an output layer over all three."""
    rng = np.random.default_rng(seed)
    weights = {
        "input": rng.normal(0, 0.05, (n_features, width)),
        "from_input": rng.normal(0, width**-0.5, (4, 2, width, width)),
        "from_state": rng.normal(0, 0.5 * width**-0.5, (4, 2, width, width)),
        "gate_bias": np.zeros((4, 2, 1, width)),
        "output": rng.normal(0, 0.1, (3, width, 1)),
    }
    weights["gate_bias"][1] = 1
    return {name: array.astype(np.float32) for name, array in weights.items()}


class SequencePass:
    """A forward pass over sequences of the given ``lengths``. Features may be supplied in batches of rows."""

    def __init__(
        self, weights: Weights, features: Iterable[np.ndarray], lengths: np.ndarray
    ):
        self._weights = weights
        self._inputs = np.tanh(
            np.concatenate([batch @ weights["input"] for batch in features])
        )

        order = np.argsort(-lengths, kind="stable")
        n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        step = parent_indices(n_active)
        sequence = order[concat_ranges(0, n_active)]
        ends = np.cumsum(lengths)[sequence]
        self._rows = np.stack([ends - lengths[sequence] + step, ends - 1 - step])
        self._steps = [
            slice(end - count, end)
            for end, count in zip(np.cumsum(n_active).tolist(), n_active.tolist())
        ]
        self._previous = np.where(
            step > 0, np.arange(len(step)) - n_active[step - 1], -1
        )

        # Gate order is input, forget, output, candidate. Cell and hidden states have a trailing row of zeros,
        # which serves as the initial state of every sequence.
        self._gates = (
            self._inputs[self._rows] @ weights["from_input"] + weights["gate_bias"]
        )
        self._cells, self._states = np.zeros(
            (2, 2, len(step) + 1, self._inputs.shape[1]), self._inputs.dtype
        )
        for current in self._steps:
            previous = self._previous[current]
            gates = self._gates[:, :, current]
            gates += self._states.take(previous, axis=1) @ weights["from_state"]
            gates[:3], gates[3] = _sigmoid(gates[:3]), np.tanh(gates[3])
            self._cells[:, current] = cell = gates[0] * gates[3] + gates[
                1
            ] * self._cells.take(previous, axis=1)
            self._states[:, current] = gates[2] * np.tanh(cell)

        self._places = np.argsort(self._rows, axis=1)
        self._outputs = np.stack([*self._in_row_order(self._states), self._inputs])
        self.logits = (self._outputs @ weights["output"]).sum(axis=(0, 2))

    def _in_row_order(self, packed: np.ndarray) -> list[np.ndarray]:
        return [
            direction.take(indices, axis=0)
            for direction, indices in zip(packed, self._places)
        ]

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute gradients of the summed cross-entropy loss using backpropagation through time."""
        weights = self._weights
        d_logits = (_sigmoid(self.logits) - labels).astype(self.logits.dtype)[:, None]
        d_outputs = d_logits * weights["output"].mT
        d_cells = np.zeros_like(self._cells)
        d_states = np.zeros_like(self._states)
        d_gates = np.empty_like(self._gates)
        d_states[:, :-1] = [
            direction.take(rows, axis=0)
            for direction, rows in zip(d_outputs, self._rows)
        ]

        input_gate, forget_gate, output_gate, candidates = self._gates
        tanh_cells = np.tanh(self._cells[:, :-1])
        previous_cells = self._cells.take(self._previous, axis=1)
        d_state_d_cell = output_gate * (1 - tanh_cells**2)
        d_gates[:3] = (
            np.stack([candidates, previous_cells, tanh_cells])
            * self._gates[:3]
            * (1 - self._gates[:3])
        )
        d_gates[3] = input_gate * (1 - candidates**2)
        recurrent_weights_t = np.ascontiguousarray(weights["from_state"].mT)
        for current in reversed(self._steps):
            previous = self._previous[current]
            d_state = d_states[:, current]
            d_cell = d_cells[:, current] + d_state * d_state_d_cell[:, current]
            d_gates[:, :, current] *= [d_cell, d_cell, d_state, d_cell]
            d_cells[:, previous] = d_cell * forget_gate[:, current]
            d_states[:, previous] += (d_gates[:, :, current] @ recurrent_weights_t).sum(
                axis=0
            )

        d_inputs = d_outputs[2] + sum(
            self._in_row_order((d_gates @ weights["from_input"].mT).sum(axis=0))
        )
        return {
            "input": features.T @ (d_inputs * (1 - self._inputs**2)),
            "from_input": self._inputs[self._rows].mT @ d_gates,
            "from_state": self._states.take(self._previous, axis=1).mT @ d_gates,
            "gate_bias": d_gates.sum(axis=2, keepdims=True),
            "output": self._outputs.mT @ d_logits,
        }
