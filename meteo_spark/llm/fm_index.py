"""An FM-index over integer symbols with vectorized batch search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and for the layout of
the wavelet tree Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015).
"""

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be a unique sentinel."""
    n = len(symbols)
    order = np.arange(n)
    tied = np.arange(n)
    rank = symbols.astype(np.int64)
    radix, step = max(n, int(rank.max()) + 1), 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * radix + rank.take(suffixes + step, mode="clip")
        sort_idx = np.argsort(keys)
        suffixes = suffixes[sort_idx]
        keys = keys[sort_idx]
        is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        step *= 2
    return order


class _RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.r_[packed, np.zeros(8 - len(packed) % 8, np.uint8)].view("<u8")
        self._ones_before = np.r_[
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        ]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )


class WaveletTree:
    """Stores a sequence as one bit vector per symbol bit, with the nodes of each level concatenated.

    Levels run from the least to the most significant bit, so the leaves are sorted and a descent ends at
    the number of smaller symbols plus the symbol's rank. This is the LF mapping that an FM-index needs.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self._levels.append((_RankBitVector(is_set), len(left)))
            symbols = np.concatenate([left, right])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position. Defaults to the symbol at that position."""
        for bit, (bit_vector, n_left) in enumerate(self._levels):
            goes_right = (
                bit_vector.at(positions) if symbols is None else symbols & (1 << bit)
            )
            n_ones = bit_vector.rank(positions)
            positions = np.where(goes_right, n_left + n_ones, positions - n_ones)
        return positions


class FmIndex:
    """Finds phrases in a sequence of positive symbols, storing one in every ``sample_step`` suffix array entries."""

    def __init__(self, symbols: np.ndarray, sample_step: int = 16):
        terminated = np.r_[symbols, 0].astype(np.int32)
        suffixes = suffix_array(terminated)
        self.n_rows = len(terminated)
        self._preceding = WaveletTree(terminated[suffixes - 1])
        is_sampled = suffixes % sample_step == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase ``symbols[start : start + length]``, whose symbols must all be indexed.

        Returns the first matching suffix array row and the number of matching rows for each phrase.
        """
        ranges = np.zeros((2, len(starts)), np.int64)
        ranges[1] = self.n_rows
        active, n_matched = np.arange(len(starts)), 0
        while len(active):
            n_matched += 1
            narrowed = self._preceding.descend(
                ranges[:, active], symbols[starts[active] + lengths[active] - n_matched]
            )
            ranges[:, active] = narrowed
            active = active[(narrowed[0] < narrowed[1]) & (lengths[active] > n_matched)]
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by stepping back to the nearest sampled position."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self._sampled.at(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._preceding.descend(rows[~is_sampled])
            steps = steps + 1
        return positions
