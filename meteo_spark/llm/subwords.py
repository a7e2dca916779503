"""Subword tokenization and sliding context windows for language models."""

from collections.abc import Iterator, Sequence

import numpy as np
import tiktoken
from numpy.lib.stride_tricks import sliding_window_view

from meteo_spark.llm.batches import Chunk
from meteo_spark.llm.words import (
    LOWER_CASE,
    Words,
    distinct,
    parent_indices,
    concat_ranges,
)

ID_TYPE = np.dtype("<u2")

# BPE merges stay within a word and its leading space. The length cap keeps merging linear on text without spaces.
_MERGE_UNIT = " ?[^ ]{1,48}"


class SubwordTokenizer:
    """Tokenizes a text's words, ASCII-lowercased and each prefixed with a space, then appends the ``end`` token."""

    def __init__(self, pieces: Sequence[bytes]):
        if len(pieces) > np.iinfo(ID_TYPE).max:
            raise ValueError("the vocabulary has too many pieces for ids of 16 bits")
        self.end = len(pieces)
        self._pieces = pieces
        self._piece_lengths = np.array([len(piece) for piece in pieces])
        self._encoding = None

    def _spell(self, word_bytes: bytes) -> np.ndarray:
        if self._encoding is None:
            ranks = {piece: rank for rank, piece in enumerate(self._pieces)}
            self._encoding = tiktoken.Encoding(
                "words", pat_str=_MERGE_UNIT, mergeable_ranks=ranks, special_tokens={}
            )
        # Replace each invalid UTF-8 byte with a question mark, so every word keeps its byte length.
        text = (
            word_bytes.decode(errors="surrogateescape")
            .encode(errors="replace")
            .decode()
        )
        return self._encoding.encode_to_numpy(text, disallowed_special=())

    def encode(self, texts: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts. Each distinct word is tokenized only once."""
        words = Words(texts, LOWER_CASE)
        unique_idx, codes = distinct(words.hashes())
        lengths = words.lengths[unique_idx] + 1
        piece_ids = self._spell(
            words.data[concat_ranges(words.starts[unique_idx] - 1, lengths)].tobytes()
        ).astype(ID_TYPE)
        word_ends = np.searchsorted(
            np.cumsum(self._piece_lengths[piece_ids]), np.cumsum(lengths), side="right"
        )

        bounds = np.r_[0, word_ends, len(piece_ids) + 1]
        text_ends = np.cumsum(words.counts)
        codes = np.insert(codes, text_ends, len(unique_idx))
        n_tokens = np.diff(bounds)[codes]
        token_ids = np.r_[piece_ids, ID_TYPE.type(self.end)][
            concat_ranges(bounds[codes], n_tokens)
        ]
        return token_ids, np.diff(
            np.cumsum(n_tokens)[text_ends + np.arange(len(texts))], prepend=0
        )


class ContextWindows:
    """Sliding windows over texts of ``token_counts`` tokens, with every token scored in exactly one window.

    A window has ``length`` target tokens and one preceding token, which is ``start`` in a text's first window.
    Subsequent windows repeat ``overlap`` tokens as unscored context. Context never crosses text boundaries.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        token_counts: np.ndarray,
        start: int,
        length: int,
        overlap: int,
    ):
        stride = length - overlap
        window_counts = np.maximum((token_counts - overlap - 1) // stride, 0) + 1
        self.texts = parent_indices(window_counts)
        offsets = stride * concat_ranges(0, window_counts)
        self._starts = (np.cumsum(token_counts) - token_counts)[self.texts] + offsets
        self._first, self._end = (
            overlap * (offsets > 0),
            token_counts[self.texts] - offsets,
        )
        self._view = sliding_window_view(
            np.pad(tokens, (1, length), constant_values=start), length + 1
        )

    def openings_first(self) -> np.ndarray:
        """Return window indices sorted by context length, so that it is uniform within nearly every batch."""
        return np.argsort(self._first, kind="stable")

    def batches(
        self, batch_size: int, order: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of windows with their loss masks, in the given ``order`` (text order by default)."""
        order = np.arange(len(self.texts)) if order is None else order
        pos = np.arange(self._view.shape[1] - 1)
        for rows in np.split(order, range(batch_size, len(order), batch_size)):
            yield self._view[self._starts[rows]], (pos >= self._first[rows, None]) & (
                pos < self._end[rows, None]
            )
