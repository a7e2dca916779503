"""DuckDB expressions that tokenize ``text`` into words."""

import string

_AS_WRITTEN = "coalesce(text, '')"
_LOWER_CASE = (
    f"translate({_AS_WRITTEN}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

WORDS_AS_WRITTEN = rf"regexp_extract_all({_AS_WRITTEN}, '[^\x20\x09-\x0D]+')"
LOWER_CASE_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+')"
ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def word_ngrams(table: str, key: str, words_expr: str, width: int) -> str:
    """Build a query that returns one row per word.

    Each row has the word's 1-based position (``place``), its text's ``n_words``, and the n-gram of up to
    ``width`` words starting at that position (``run``).
    """
    return f"""
    SELECT {key}, place, n_words,
           list(word) OVER (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS run
    FROM (SELECT {key}, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT {key}, {words_expr} AS words FROM {table}))"""
