"""A small causal self-attention network in NumPy, with forward and backward passes.

A single attention head (Vaswani et al., 2017) computes each token's context, which is added to the token's
embedding and also gates it. Position is encoded as a linear distance penalty (ALiBi; Press et al.,
"Train Short, Test Long", 2022). With one head, the query and key matrices only appear as a product, so the
product is learned directly.
"""

from dataclasses import dataclass

import numpy as np

from meteo_spark.llm.adam import RowGradient, Weights
from meteo_spark.llm.tree_softmax import (
    FAN_OUT,
    MAX_LOGIT,
    TreeSoftmaxPass,
    TokenTree,
    exponentiate,
    find_run_starts,
    sum_runs,
)

_PENALTY_PER_TOKEN = 0.5


def _causal_mask(length: int, dtype: np.dtype) -> np.ndarray:
    """Build a multiplicative attention mask that is 0 for future tokens and decays with distance for past ones."""
    distance = np.arange(length)[:, None] - np.arange(length)
    return (
        np.exp(-(_PENALTY_PER_TOKEN * distance).clip(0, MAX_LOGIT)) * (distance >= 0)
    ).astype(dtype)


def _project(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Project the whole batch in one matrix multiplication; a plain ``@`` would run one per window."""
    return (vectors.reshape(-1, vectors.shape[-1]) @ matrix).reshape(
        *vectors.shape[:-1], -1
    )


def _summed_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])


@dataclass
class AttentionNetwork:
    """A next-token prediction network over batches of context windows.

    ``windows`` has one row of tokens per window. ``target_mask`` has one column fewer and marks which
    tokens after the first are prediction targets.
    """

    tree: TokenTree
    weights: Weights

    @classmethod
    def untrained(cls, counts: np.ndarray, width: int, seed: int) -> "AttentionNetwork":
        """Initialise a network that predicts from unigram ``counts``. Output feature 0 is fixed at 1 for the bias."""
        tree = TokenTree(counts)
        rng = np.random.default_rng(seed)
        biases = tree.unigram_logits()
        weights = {
            "embedding": rng.normal(0, 0.1, (len(counts), width)),
            "query": rng.normal(0, 0.5 * width**-0.5, (width, width)),
            "value": rng.normal(0, width**-0.5, (width, width)),
            "nodes": np.concatenate(
                [biases[:, None], np.zeros((len(biases), width - 1, FAN_OUT))], axis=1
            ),
        }
        return cls(
            tree, {name: array.astype(np.float32) for name, array in weights.items()}
        )

    def log_probabilities(
        self, windows: np.ndarray, target_mask: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target token, and 0 for other positions."""
        forward = _AttentionPass(self, windows, target_mask)
        result = np.zeros(target_mask.shape)
        log_probs = np.zeros(forward.askers.shape[:2])
        log_probs.ravel()[forward.positions] = forward.descent.log_probabilities()
        result[:, forward.n_silent :] = log_probs
        return result

    def gradients(
        self, windows: np.ndarray, target_mask: np.ndarray
    ) -> dict[str, np.ndarray | RowGradient]:
        """Return the gradient of the target tokens' summed negative log-likelihood for each weight array."""
        return _AttentionPass(self, windows, target_mask).backward()


class _AttentionPass:
    """Forward-pass activations for one batch, indexed by window, token and feature.

    The first ``n_silent`` tokens are context-only in every window, so queries are computed only for the
    remaining tokens, whose embeddings are stored in ``askers``.
    """

    def __init__(
        self, network: AttentionNetwork, windows: np.ndarray, target_mask: np.ndarray
    ):
        self.weights = weights = network.weights
        self.tokens = windows[:, :-1]
        self.n_silent = target_mask.any(axis=0).argmax()
        self.inputs = weights["embedding"].take(self.tokens, axis=0)
        self.askers = np.ascontiguousarray(self.inputs[:, self.n_silent :])
        self.queries = _project(self.askers, weights["query"])

        length = target_mask.shape[1]
        dtype = self.inputs.dtype
        self.attention = exponentiate(self.queries @ self.inputs.mT)
        self.attention *= _causal_mask(length, dtype)[self.n_silent :]
        self.attention *= 1 / _project(self.attention, np.ones(length, dtype))
        self.context = self.attention @ self.inputs

        self.values = _project(self.context, weights["value"])
        states = self.values * self.askers
        states += self.values
        states += self.askers
        states[..., 0] = 1

        positions = np.flatnonzero(target_mask[:, self.n_silent :])
        targets = windows[:, self.n_silent + 1 :].take(positions)
        order = np.argsort(targets, kind="stable")
        self.positions = positions.take(order)
        states = states.reshape(-1, states.shape[-1])
        targets = targets.take(order).astype(np.int64)
        self.descent = TreeSoftmaxPass(
            network.tree, weights["nodes"], states, self.positions, targets
        )

    def backward(self) -> dict[str, np.ndarray | RowGradient]:
        d_states, d_nodes = self.descent.gradients()
        state_indices = np.full(self.askers.shape[:2], -1)
        state_indices.ravel()[self.positions] = np.arange(len(d_states))
        d_query_inputs = d_states.take(state_indices, axis=0)
        d_query_inputs[state_indices < 0] = d_query_inputs[..., 0] = 0
        d_values = d_query_inputs * self.askers
        d_values += d_query_inputs
        d_query_inputs += d_query_inputs * self.values

        d_context = _project(d_values, self.weights["value"].T)
        d_inputs = self.attention.mT @ d_context
        d_logits = d_context @ self.inputs.mT
        d_logits -= np.einsum("wtf,wtf->wt", d_context, self.context)[..., None]
        d_logits *= self.attention
        d_queries = d_logits @ self.inputs
        d_query_inputs += _project(d_queries, self.weights["query"].T)
        d_inputs += d_logits.mT @ self.queries
        d_inputs[:, self.n_silent :] += d_query_inputs

        order = np.argsort(self.tokens, axis=None, kind="stable")
        tokens = self.tokens.take(order)
        starts = find_run_starts(tokens)
        d_embeddings = sum_runs(
            d_inputs.reshape(len(order), -1).take(order, axis=0), starts
        )
        return {
            "embedding": RowGradient(tokens[starts], d_embeddings),
            "query": _summed_outer_products(self.askers, d_queries),
            "value": _summed_outer_products(self.context, d_values),
            "nodes": d_nodes,
        }
