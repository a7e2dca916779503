"""Word shingle sets with MinHash signatures and exact intersection sizes."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from meteo_spark.llm.batches import Chunk
from meteo_spark.llm.words import (
    LOWER_CASE,
    Words,
    combine_hash_keys,
    hash_ngram_windows,
    parent_indices,
)


@dataclass
class ShingleSets:
    """A batch of shingle sets, stored as a flat array of ``hashes`` with per-set ``sizes``."""

    hashes: np.ndarray
    sizes: np.ndarray

    def _reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(self.sizes), values.dtype)
        non_empty = self.sizes > 0
        result[non_empty] = ufunc.reduceat(
            values, (np.cumsum(self.sizes) - self.sizes)[non_empty]
        )
        return result

    def digests(self) -> np.ndarray:
        """Return an order-independent 128-bit digest of each set."""
        return np.stack(
            [
                self._reduce(np.add, self.hashes),
                self._reduce(np.bitwise_xor, self.hashes),
            ],
            axis=1,
        )

    def signatures(self, n_hashes: int, seed: int) -> np.ndarray:
        """Return ``n_hashes`` 16-bit MinHash values per set. Their match rate estimates Jaccard similarity."""
        multipliers = (
            np.random.default_rng(seed).integers(
                1 << 32, size=n_hashes, dtype=np.uint32
            )
            | 1
        )
        hashes32 = (self.hashes >> 32).astype(np.uint32)
        permuted = np.empty(len(self.hashes), np.uint32)
        min_hashes = [
            self._reduce(np.minimum, np.multiply(hashes32, factor, out=permuted))
            for factor in multipliers
        ]
        # Minimum hashes have leading zeros, so remix them before taking the top 16 bits.
        return (np.stack(min_hashes, axis=1) * multipliers >> 16).astype(np.uint16)

    def shared_by_pairs(self, other: "ShingleSets") -> np.ndarray:
        """Return the intersection size of each set with the set at the same index in ``other``."""
        set_ids = parent_indices(self.sizes)
        is_shared = pd.Index(combine_hash_keys(self.hashes, set_ids)).isin(
            combine_hash_keys(other.hashes, parent_indices(other.sizes))
        )
        return np.bincount(set_ids[is_shared], minlength=len(self.sizes))

    def shared_by_all(self, other: "ShingleSets", block_size: int = 2048) -> np.ndarray:
        """Return all-pairs intersection sizes with ``other``, computed as a blocked product of incidence matrices."""
        common = pd.Index(self.hashes).intersection(pd.Index(other.hashes))
        sides = [
            (
                len(side.sizes),
                parent_indices(side.sizes),
                common.get_indexer(side.hashes),
            )
            for side in (self, other)
        ]
        n_shared = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for start in range(0, len(common), block_size):
            matrices = []
            for n_sets, rows, columns in sides:
                in_block = (columns >= start) & (columns < start + block_size)
                matrices.append(
                    np.zeros((n_sets, min(block_size, len(common) - start)), np.float32)
                )
                matrices[-1][rows[in_block], columns[in_block] - start] = 1
            n_shared += (matrices[0] @ matrices[1].T).astype(np.int64)
        return n_shared


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: words per shingle (``shingle_words``) and minimum Jaccard similarity (``percent``).

    Texts are split on ASCII whitespace and ASCII-lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words never matches.
    """

    shingle_words: int = 5
    percent: int = 75

    def sets(self, texts: Chunk) -> ShingleSets:
        """Return the distinct shingles of each text."""
        words = Words(texts, LOWER_CASE)
        text_ids, _, hashes = hash_ngram_windows(
            words.hashes(), words.counts, self.shingle_words
        )
        is_first = ~pd.Index(combine_hash_keys(hashes, text_ids)).duplicated()
        return ShingleSets(
            hashes[is_first], np.bincount(text_ids[is_first], minlength=len(texts))
        )

    def is_reached(
        self, n_shared: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, given its intersection size and set sizes."""
        return (n_shared > 0) & (
            100 * n_shared >= self.percent * (sizes + other_sizes - n_shared)
        )
