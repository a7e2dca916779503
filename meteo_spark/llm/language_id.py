"""Language identification with one subword unigram model per language.

All languages share a fixed public vocabulary and differ only in their piece probabilities, which are
learned by expectation maximisation (EM). A text's likelihood is summed over all segmentations, so no language
is scored on a segmentation that favours another. Pieces don't cross whitespace, and long words are split
into 60-byte segments. The likelihood thus factorises over words, and each distinct word is scored once per chunk.
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, when

from meteo_spark.llm.batches import MEGABYTE, Chunk, make_text_udf, sum_by_key
from meteo_spark.llm.piece_lattice import MAX_WORD_BYTES, Lattice, PieceTrie
from meteo_spark.llm.rows import is_held_out, uniform
from meteo_spark.llm.tables import read_table
from meteo_spark.llm.vocabulary import read_pieces
from meteo_spark.llm.words import (
    LOWER_CASE,
    Words,
    distinct,
    hash_spans,
    parent_indices,
    concat_ranges,
)
from meteo_spark.storage import materialize, scratch_scope

UNDETERMINED = "und"

# Limits the size of the model sent to tasks: 100 MB with a vocabulary of 50,000 pieces.
MAX_LANGUAGES = 500

# Fraction of each language's probability mass that is spread uniformly, so no text has zero likelihood.
_SMOOTHING = 0.01


def _build_word_lattice(
    trie: PieceTrie, texts: Chunk
) -> tuple[Lattice, np.ndarray, np.ndarray]:
    """Return the lattice of distinct space-prefixed words, and each occurrence's text index and lattice word id."""
    words = Words(texts, LOWER_CASE)
    n_segments = words.lengths // MAX_WORD_BYTES + 1
    word_indices = parent_indices(n_segments)
    offsets = MAX_WORD_BYTES * concat_ranges(0, n_segments)
    starts = words.starts[word_indices] - 1 + offsets
    lengths = np.minimum(words.lengths[word_indices] + 1 - offsets, MAX_WORD_BYTES)
    unique_indices, word_ids = distinct(hash_spans(words.data, starts, lengths))
    return (
        Lattice(trie, words.data, starts[unique_indices], lengths[unique_indices]),
        parent_indices(words.counts)[word_indices],
        word_ids,
    )


@dataclass
class LanguageIdentifier:
    """A language classifier with a log prior and a row of piece ``probabilities`` for each of its ``languages``."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    probabilities: np.ndarray

    def expected_pieces(
        self, texts: Chunk, language: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the E-step on texts of one language, returning piece ids and their nonzero expected counts."""
        lattice, _, word_ids = _build_word_lattice(self.trie, texts)
        counts = lattice.expected_counts(
            self.probabilities[self.languages.index(language)], np.bincount(word_ids)
        )
        return np.flatnonzero(counts), counts[counts != 0]

    def predict(self, texts: Chunk) -> dict:
        """Return each text's most probable language and its posterior probability, breaking ties by name."""
        lattice, text_indices, word_ids = _build_word_lattice(self.trie, texts)
        log_likelihoods = [
            np.bincount(
                text_indices, lattice.log_likelihoods(row)[word_ids], len(texts)
            )
            for row in self.probabilities
        ]
        log_joint = np.array(log_likelihoods) + self.log_priors[:, None]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        return {
            "lang": np.array(self.languages, object)[log_joint.argmax(axis=0)],
            "score": posterior,
        }


def fit_identifier(
    labelled: DataFrame,
    vocabulary: str | None = None,
    docs_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageIdentifier:
    """Fit a language identifier on the rows with non-null ``text`` and ``lang``.

    Priors use all of these rows. For the piece probabilities, a language with more than ``docs_per_language``
    rows is randomly downsampled to about that many. Each EM iteration is one Spark job over that sample.
    """
    labelled = labelled.select("doc_id", "text", col("lang").cast("string")).dropna(
        subset=["text", "lang"]
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").head(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    pieces = read_pieces(vocabulary)
    uniform_probs = np.full((len(doc_counts), len(pieces)), 1 / len(pieces), np.float32)
    model = LanguageIdentifier(
        PieceTrie(pieces),
        list(doc_counts),
        np.log(list(doc_counts.values())),
        uniform_probs,
    )
    if not doc_counts:
        return model

    n_docs = create_map(*map(lit, chain.from_iterable(doc_counts.items())))[col("lang")]
    with scratch_scope():
        sample = materialize(
            labelled.where(
                uniform(0, "doc_id", "text") * n_docs < docs_per_language
            ).hint("rebalance")
        )
        for _ in range(iterations):
            expected_counts = (
                sum_by_key(sample, model.expected_pieces, "lang", "double")
                .toArrow()
                .to_pandas()
            )
            for language, counts in expected_counts.groupby("group"):
                piece_probs = (
                    np.bincount(counts["key"], counts["total"], len(pieces))
                    / counts["total"].sum()
                )
                smoothed_probs = (1 - _SMOOTHING) * piece_probs + _SMOOTHING / len(
                    pieces
                )
                model.probabilities[model.languages.index(language)] = smoothed_probs
    return model


def with_language(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only the text.

    They default to ``und`` and 0 if the text is null or has no letters, or if the model has no languages.
    """
    lang, score = lit(UNDETERMINED), lit(0.0)
    if model.languages:
        prediction = make_text_udf(
            model.predict, "lang string, score double", 3 * MEGABYTE
        )("text")
        has_letter = col("text").rlike(r"\p{L}")
        lang = when(has_letter, prediction["lang"]).otherwise(lang)
        score = when(has_letter, prediction["score"]).otherwise(score)
    return docs.withColumns({"lang_pred": lang, "score": score})


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(4)
    )
    model = fit_identifier(docs.where(~col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")
