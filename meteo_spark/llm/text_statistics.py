"""Text quality statistics for detecting prose: word, symbol, repetition and character class counts."""

import unicodedata

import numpy as np
import pandas as pd

from meteo_spark.llm.batches import Chunk
from meteo_spark.llm.words import (
    AS_WRITTEN,
    WHITE_SPACE,
    Words,
    combine_hash_keys,
    covered,
    hash_ngram_windows,
    parent_indices,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 8
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)

# Character class by Unicode general category; lookups fall back to the category's first letter.
_CATEGORY_CLASSES = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def base_counts(texts: Chunk) -> dict:
    """Compute ``BASE_COUNTS`` for each text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once in the text.
    """
    words = Words(texts, AS_WRITTEN)
    text_ids, ngram_starts, ngram_hashes = hash_ngram_windows(
        words.hashes(), words.counts, REPEAT_WINDOW_WORDS
    )
    is_duplicate = pd.Index(combine_hash_keys(ngram_hashes, text_ids)).duplicated(
        keep=False
    )
    in_duplicate_ngram = covered(
        ngram_starts[is_duplicate], REPEAT_WINDOW_WORDS, len(words.starts)
    )
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, WHITE_SPACE + _UTF8_CONTINUATIONS))
            for text in texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS.encode())) for text in texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": np.bincount(
            parent_indices(words.counts)[in_duplicate_ngram], minlength=len(texts)
        ),
    }


def character_class(character: str) -> str:
    """Classify a character as one of ``CHARACTER_CLASSES``."""
    if character.isspace():
        return "space"
    category = "S" if character in SYMBOLS else unicodedata.category(character)
    return _CATEGORY_CLASSES.get(category) or _CATEGORY_CLASSES.get(
        category[0], "other"
    )


def character_histograms(texts: Chunk) -> np.ndarray:
    """Return a matrix of character counts with one row per text and one column per class.

    Consecutive digits count once, since a long phone or account number doesn't indicate lower text quality.
    """
    decoded = [f" {text.decode(errors='replace')}" for text in texts]
    ignored_class = len(CHARACTER_CLASSES)
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    alphabet = [*range(128), *pd.unique(code_points[code_points >= 128])]
    class_lookup = np.zeros(max(alphabet) + 1, np.uint8)
    class_lookup[alphabet] = [
        CHARACTER_CLASSES.index(character_class(chr(code))) for code in alphabet
    ]
    class_ids = class_lookup.take(code_points)
    is_digit = class_ids == CHARACTER_CLASSES.index("digit")
    class_ids[1:][is_digit[1:] & is_digit[:-1]] = ignored_class
    class_ids_by_text = np.split(
        class_ids, np.cumsum([len(text) for text in decoded])[:-1]
    )
    return np.array(
        [
            np.bincount(ids[1:], minlength=ignored_class)[:ignored_class]
            for ids in class_ids_by_text
        ]
    )
