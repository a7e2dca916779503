"""Vectorized word tokenization, word hashing and n-gram hashing for chunks of texts.

Words and n-grams are compared by 64-bit hashes, so two distinct values collide about once in 10**19.
"""

import string

import numpy as np
import pandas as pd

from meteo_spark.llm.batches import Chunk

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
SPACE = ord(" ")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIXER, _SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    uppercase = string.ascii_uppercase.encode() if lower_case else b""
    return bytes.maketrans(
        separators + uppercase, b" " * len(separators) + uppercase.lower()
    )


# Tokenization rules. Only A-Z is lowercased, and non-ASCII characters always count as word characters.
AS_WRITTEN = _build_translation_table(WHITE_SPACE, lower_case=False)
LOWER_CASE = _build_translation_table(WHITE_SPACE, lower_case=True)
ALPHANUMERIC = _build_translation_table(NOT_ALPHANUMERIC, lower_case=True)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in flattened lists of the given lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions inside any span. Spans may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + lengths, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one position per distinct hash, and codes mapping each input hash to its entry in those positions."""
    codes, uniques = pd.factorize(hashes)
    positions = np.empty(len(uniques), np.int64)
    positions[codes] = np.arange(len(codes))
    return positions, codes


def combine_hash_keys(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine hashes and integers into composite keys that match only when both components match."""
    return hashes + values.astype(np.uint64) * _GOLDEN


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> 30
    values *= _FIRST_MIXER
    values ^= values >> 27
    values *= _SECOND_MIXER
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte blocks. ``data`` must extend at least seven bytes past the last span."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return _mix_bits(
            combine_hash_keys(
                blocks[positions] & _LOW_BYTES.take(remaining, mode="clip"), remaining
            )
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        span_indices,
        hash_blocks(starts[span_indices] + offsets, lengths[span_indices] - offsets),
    )
    return hashes


def ngram_windows(counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of every n-gram of ``width`` words.

    A non-empty text with fewer than ``width`` words yields a single, shorter n-gram.
    """
    ngram_counts = np.maximum(counts - width + 1, counts > 0)
    return parent_indices(ngram_counts), concat_ranges(
        np.cumsum(counts) - counts, ngram_counts
    )


def hash_ngram_windows(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the :func:`ngram_windows` of texts with ``counts`` words, along with a hash of each n-gram."""
    pad_size = width - 1
    padded = np.zeros(len(hashes) + pad_size * (len(counts) + 1), np.uint64)
    padded[concat_ranges(np.cumsum(counts + pad_size) - counts - pad_size, counts)] = (
        hashes
    )
    window_hashes = padded[: len(padded) - pad_size].copy()
    for shift in range(1, width):
        window_hashes *= _FIRST_MIXER
        window_hashes += padded[shift : shift + len(window_hashes)]
    text_indices, starts = ngram_windows(counts, width)
    return (
        text_indices,
        starts,
        _mix_bits(window_hashes[starts + pad_size * text_indices]),
    )


class Words:
    """The words of a chunk, stored as ``starts`` and ``lengths`` into ``data``, where a space precedes each word.

    Text ``i`` begins at ``text_starts[i]`` and has ``counts[i]`` words.
    """

    def __init__(self, texts: Chunk, translation_table: bytes):
        self.data = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(translation_table), np.uint8
        )
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        in_word = self.data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.lengths = boundaries[1::2] - boundaries[0::2]
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)
