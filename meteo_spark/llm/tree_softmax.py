"""Hierarchical softmax: a token's probability is the product of the branch probabilities on its Huffman tree path.

See Morin and Bengio, "Hierarchical Probabilistic Neural Network Language Model" (2005). The probabilities
of all tokens sum to 1, but each token needs only two or three 16-way softmaxes instead of a 50,000-way one.
"""

import heapq
import math

import numpy as np

from meteo_spark.llm.adam import RowGradient
from meteo_spark.llm.words import concat_ranges

FAN_OUT = 16

# Logits are clipped to this bound to avoid overflow and underflow when exponentiating.
MAX_LOGIT = 25.0

# Each node's hidden states are padded to tiles of this size, so one batched matmul covers all nodes.
_TILE_SIZE = 32


def _huffman_depths(counts: np.ndarray) -> np.ndarray:
    padding = [0.0] * ((1 - len(counts)) % (FAN_OUT - 1))
    heap = [(count, leaf) for leaf, count in enumerate(counts.tolist() + padding)]
    n_leaves, merges = len(heap), []
    heapq.heapify(heap)
    while len(heap) > 1:
        weights, children = zip(*(heapq.heappop(heap) for _ in range(FAN_OUT)))
        heapq.heappush(heap, (sum(weights), n_leaves + len(merges)))
        merges.append(list(children))
    depths = np.zeros(n_leaves + len(merges), np.int64)
    for node in reversed(range(len(merges))):
        depths[merges[node]] = depths[n_leaves + node] + 1
    return np.sort(depths[: len(counts)])


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    )


def sum_runs(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the rows from each start index to the next. Column pairs are added in one step as complex numbers."""
    if rows.shape[-1] % 2:
        return np.add.reduceat(rows, starts)
    return np.add.reduceat(rows.view(np.result_type(rows, np.complex64)), starts).view(
        rows.dtype
    )


def exponentiate(logits: np.ndarray) -> np.ndarray:
    """Convert logits to positive unnormalized probabilities, overwriting the input.

    For float32, this interpolates linearly between powers of two and overestimates ``exp`` by at most 6.2%
    (Schraudolph, "A Fast, Compact Approximation of the Exponential Function", 1999). Both training and
    scoring normalize the results by their sum, so the model is still a valid probability distribution.
    """
    logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits)
    if logits.dtype != np.float32:
        return np.exp(logits, out=logits)
    # Reinterpret a fixed-point value with 23 fractional bits as a float32 exponent (bias 127) and mantissa.
    logits *= 2**23 / math.log(2)
    bits = logits.astype(np.int32)
    bits += 127 << 23
    return bits.view(np.float32)


class TokenTree:
    """Canonical Huffman tree over tokens numbered in descending order of their positive ``counts``.

    Nodes are numbered in level order, and branch ``b`` belongs to node ``b // FAN_OUT``. At level ``l``, the
    tokens from ``firsts[l]`` onward follow ``branches[l]``, so sorted tokens visit the nodes in sorted order.
    """

    def __init__(self, counts: np.ndarray):
        leaves_per_level = np.bincount(_huffman_depths(counts))[1:]
        self.firsts = np.cumsum(leaves_per_level) - leaves_per_level
        local_branches = []
        level_branches = np.zeros(0, np.int64)
        for n_leaves in leaves_per_level[::-1]:
            level_branches = np.r_[
                np.arange(n_leaves), n_leaves + level_branches // FAN_OUT
            ]
            local_branches.insert(0, level_branches)
        node_offsets = np.cumsum(
            [0, *(level[-1] // FAN_OUT + 1 for level in local_branches)]
        )
        self.branches = [
            level + FAN_OUT * offset
            for level, offset in zip(local_branches, node_offsets)
        ]
        size = FAN_OUT * node_offsets[-1]
        totals = sum(
            np.bincount(level, counts[first:], size)
            for level, first in zip(self.branches, self.firsts)
        )
        self._flows = totals.reshape(-1, FAN_OUT)

    def unigram_logits(self) -> np.ndarray:
        """Return the per-node logits that reproduce the unigram distribution."""
        return np.log((self._flows / self._flows.sum(axis=1, keepdims=True)).clip(1e-9))


class TreeSoftmaxPass:
    """Forward pass from selected ``rows`` of ``states`` to their sorted ``targets``, with a weight matrix per node."""

    def __init__(
        self,
        tree: TokenTree,
        nodes: np.ndarray,
        states: np.ndarray,
        rows: np.ndarray,
        targets: np.ndarray,
    ):
        self._firsts = np.searchsorted(targets, tree.firsts)
        starts = find_run_starts(targets)
        tokens, counts = targets[starts], np.diff(starts, append=len(targets))
        levels = list(
            zip(tree.branches, tree.firsts, np.searchsorted(tokens, tree.firsts))
        )
        branches = np.concatenate(
            [level.take(tokens[start:] - first) for level, first, start in levels]
        )
        counts = np.concatenate([counts[start:] for *_, start in levels])
        node_ids = branches // FAN_OUT
        starts = find_run_starts(node_ids)
        sizes = np.add.reduceat(counts, starts)
        self._nodes = node_ids[starts]
        self._n_tiles = (sizes - 1) // _TILE_SIZE + 1
        slot_offsets = _TILE_SIZE * (np.cumsum(self._n_tiles) - self._n_tiles)
        self._slots = concat_ranges(slot_offsets, sizes)
        self._padding = concat_ranges(slot_offsets + sizes, -sizes % _TILE_SIZE)
        self._taken = self._slots * FAN_OUT + np.repeat(branches % FAN_OUT, counts)

        source_rows = np.zeros(_TILE_SIZE * self._n_tiles.sum(), np.int64)
        source_rows[self._slots] = np.concatenate(
            [rows[first:] for first in self._firsts]
        )
        self._states = states.take(source_rows, axis=0).reshape(
            -1, _TILE_SIZE, states.shape[1]
        )
        self._weights = nodes.take(np.repeat(self._nodes, self._n_tiles), axis=0)
        self._odds = exponentiate((self._states @ self._weights).reshape(-1, FAN_OUT))
        self._totals = self._odds @ np.ones(FAN_OUT, states.dtype)
        self._level_slots = np.split(
            self._slots, np.cumsum(len(targets) - self._firsts)[:-1]
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log of each target's probability."""
        branch_log_probs = np.zeros(len(self._totals))
        branch_log_probs[self._slots] = np.log(
            self._odds.take(self._taken) / self._totals.take(self._slots)
        )
        return self._summed_over_levels(branch_log_probs)

    def gradients(self) -> tuple[np.ndarray, RowGradient]:
        """Return the gradients of the total negative log-likelihood with respect to the states and node weights."""
        scale = 1 / self._totals
        scale[self._padding] = 0
        logit_grads = np.einsum("sb,s->sb", self._odds, scale)
        logit_grads.ravel()[self._taken] -= 1
        logit_grads = logit_grads.reshape(-1, _TILE_SIZE, FAN_OUT)
        slot_grads = (logit_grads @ self._weights.mT).reshape(len(scale), -1)
        node_grads = sum_runs(
            self._states.mT @ logit_grads, np.cumsum(self._n_tiles) - self._n_tiles
        )
        return self._summed_over_levels(slot_grads), RowGradient(
            self._nodes, node_grads
        )

    def _summed_over_levels(self, slot_values: np.ndarray) -> np.ndarray:
        sums = slot_values.take(self._level_slots[0], axis=0)
        for first, slots in zip(self._firsts[1:], self._level_slots[1:]):
            sums[first:] += slot_values.take(slots, axis=0)
        return sums
