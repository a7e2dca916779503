"""Word unigram model with add-one smoothing, used as a baseline for other scores.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text. A token
seen c times in a corpus of N tokens, V of them distinct, has probability ``(c + 1) / (N + V + 1)``.

The vocabulary grows with the corpus, so only frequent words are shipped to the tasks. Rare words are
looked up with a join, in which no word from the training texts can be a hot key.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from meteo_spark.llm.batches import Chunk, to_list_array, count_keys, make_text_udf
from meteo_spark.llm.words import LOWER_CASE, Words, parent_indices
from meteo_spark.storage import materialize

MAX_FREQUENT = 4_000_000

_END_TOKEN = 0
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, n_frequent bigint, score double, rare array<bigint>"
)


def _tokenize(texts: Chunk) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, LOWER_CASE)
    return (
        np.insert(words.hashes().view(np.int64), np.cumsum(words.counts), _END_TOKEN),
        words.counts + 1,
    )


def score_frequent_words(
    docs: DataFrame, train_docs: DataFrame, max_frequent: int = MAX_FREQUENT
) -> tuple[DataFrame, DataFrame]:
    """Score documents on their frequent words, and return the materialized results and the counts of all words.

    Each result has a ``row`` struct (the document without its text) and a ``partial`` score. A word is frequent
    if it makes up at least ``1 / max_frequent`` of the tokens, so tasks receive at most ``max_frequent``
    words at 16 bytes each.
    """
    vocabulary = materialize(
        count_keys(train_docs, lambda texts: _tokenize(texts)[0]).select("key", "total")
    )
    n_total, n_distinct = vocabulary.agg(zeroifnull(F.sum("total")), count("*")).first()
    table = vocabulary.where(
        col("total") >= math.ceil(n_total / max_frequent)
    ).toArrow()
    frequent_index = pd.Index(table["key"].to_numpy())
    log_counts = np.log10(np.r_[table["total"].to_numpy(), 0] + 1)

    def score_chunk(texts: Chunk) -> dict:
        tokens, counts = _tokenize(texts)
        text_indices = parent_indices(counts)
        vocab_indices = frequent_index.get_indexer(tokens)
        rare_positions = np.flatnonzero(vocab_indices < 0)
        n_rare = np.bincount(text_indices[rare_positions], minlength=len(texts))
        return {
            "n_tokens": counts,
            "n_frequent": counts - n_rare,
            "score": np.bincount(text_indices, log_counts[vocab_indices])
            - counts * math.log10(n_total + n_distinct + 1),
            "rare": to_list_array(tokens[rare_positions], n_rare),
        }

    partial_score = make_text_udf(score_chunk, _PARTIAL_SCORE_SCHEMA)("text").alias(
        "partial"
    )
    row = (
        struct("*")
        .withField("train_tokens", lit(n_total).cast("bigint"))
        .dropFields("text")
        .alias("row")
    )
    return (
        materialize(
            docs.select(
                monotonically_increasing_id().alias("number"), row, partial_score
            )
        ),
        vocabulary,
    )


def add_rare_words(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the rare words to the partial scores from :func:`score_frequent_words`, and flatten each ``row``."""
    rare = docs.select("number", explode("partial.rare").alias("key")).join(
        vocabulary, "key"
    )
    rare_scores = rare.groupBy("number").agg(
        count("*").alias("n_rare"), F.sum(log10(col("total") + 1)).alias("logs")
    )

    scored_row = (
        col("row")
        .withField("n_tokens", col("partial.n_tokens"))
        .withField("n_known", col("partial.n_frequent") + zeroifnull("n_rare"))
        .withField("base_score", col("partial.score") + zeroifnull("logs"))
    )
    return (
        docs.join(rare_scores, "number", "left")
        .select(scored_row.alias("row"))
        .select("row.*")
    )


def with_unigram_score(
    docs: DataFrame, train_docs: DataFrame, max_frequent: int = MAX_FREQUENT
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` (its log10 probability).

    With an empty training set, every token is out of vocabulary and every score is 0.
    """
    return add_rare_words(*score_frequent_words(docs, train_docs, max_frequent))
