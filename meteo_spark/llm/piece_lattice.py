"""Subword segmentation lattices and the forward-backward algorithm for a unigram language model.

See Kudo, "Subword Regularization" (2018). Each step processes one byte position, vectorized over all words.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

MAX_WORD_BYTES = 60

# Per-byte scaling factor that prevents underflow. With piece probabilities down to 1e-8, the scaled likelihood
# of a word of MAX_WORD_BYTES stays within float64 range, so the recursion need not run in log space.
_SCALE_PER_BYTE = 2.0**12


class PieceTrie:
    """A trie of vocabulary pieces with vectorized traversal. Node 0 is the root."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )
        self.piece_at = np.full(len(node_ids), -1)
        self.piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
        self.scales = _SCALE_PER_BYTE ** np.array(
            [min(len(piece), MAX_WORD_BYTES) for piece in pieces]
        )

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child node for each (node, byte) pair, or 0 if there is no such edge."""
        return self._edges.get_indexer(256 * nodes + next_bytes) + 1


class Lattice:
    """A segmentation lattice with an arc for each piece occurrence in the words ``data[start : start + length]``.

    Words are sorted by descending length, so those long enough to reach a position always form a leading slice.
    """

    def __init__(
        self, trie: PieceTrie, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        self._scales = trie.scales
        self._lengths = lengths
        self._order = np.argsort(-lengths, kind="stable")
        self._reaching = np.r_[
            np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1], 0
        ]
        starts = starts[self._order]
        byte_columns = [
            data[starts[:count] + position]
            for position, count in enumerate(self._reaching[1:-1])
        ]
        self._arcs = []
        for begin, column in enumerate(byte_columns):
            word_ids = np.arange(len(column))
            nodes = np.zeros(len(column), np.int64)
            end = begin
            while len(word_ids):
                nodes = trie.step(nodes, byte_columns[end][word_ids])
                end += 1
                active = np.flatnonzero(nodes)
                word_ids, nodes = word_ids[active], nodes[active]
                piece_ids = trie.piece_at[nodes]
                matches = np.flatnonzero(piece_ids >= 0)
                self._arcs.append((begin, end, word_ids[matches], piece_ids[matches]))
                n_longer = np.searchsorted(word_ids, self._reaching[end + 1])
                word_ids = word_ids[:n_longer]
                nodes = nodes[:n_longer]

    def _forward(self, scaled_probs: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        alpha = [np.zeros(count) for count in self._reaching[:-1]]
        alpha[0][:] = 1
        for begin, end, word_ids, piece_ids in self._arcs:
            alpha[end][word_ids] += alpha[begin][word_ids] * scaled_probs[piece_ids]
        likelihoods_by_length = [
            sums[n_longer:] for sums, n_longer in zip(alpha, self._reaching[1:])
        ]
        return alpha, np.concatenate(likelihoods_by_length[::-1])

    def log_likelihoods(self, piece_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all segmentations with the forward algorithm."""
        scaled_likelihoods = np.empty(len(self._order))
        scaled_likelihoods[self._order] = self._forward(piece_probs * self._scales)[1]
        return np.log(scaled_likelihoods) - self._lengths * np.log(_SCALE_PER_BYTE)

    def expected_counts(
        self, piece_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece with the forward-backward algorithm."""
        scaled_probs = piece_probs * self._scales
        counts = np.zeros(len(piece_probs))
        alpha, scaled_likelihoods = self._forward(scaled_probs)
        weights = word_counts[self._order] / scaled_likelihoods
        beta = [
            np.r_[np.zeros(n_longer), weights[n_longer:n]]
            for n, n_longer in zip(self._reaching, self._reaching[1:])
        ]
        for begin, end, word_ids, piece_ids in reversed(self._arcs):
            arc_beta = scaled_probs[piece_ids] * beta[end][word_ids]
            beta[begin][word_ids] += arc_beta
            np.add.at(counts, piece_ids, alpha[begin][word_ids] * arc_beta)
        return counts
