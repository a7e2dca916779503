"""Filter out documents whose character or common-word distributions diverge from those of every language.

Each language has two reference histograms: one of character classes, and one of its most common words with
a single bin for all others. A document is compared with its nearest language, so a missing or wrong ``lang``
doesn't penalize it. The character histogram detects all-caps text and symbol noise; the word histogram detects
keyword lists and word salad. The metric is the Jensen-Shannon distance, from 0 (identical) to 1 (disjoint).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    desc,
    median,
    row_number,
)

from meteo_spark.llm.batches import Chunk, count_keys, make_text_udf
from meteo_spark.llm.tables import read_table
from meteo_spark.llm.text_statistics import (
    BASE_COUNTS,
    CHARACTER_CLASSES,
    base_counts,
    character_histograms,
)
from meteo_spark.llm.words import ALPHANUMERIC, Words, parent_indices
from meteo_spark.storage import materialize, scratch_scope

# Limits the number of references sent to tasks; each takes about a kilobyte.
MAX_LANGUAGES = 10_000

_COUNT_FIELDS = ", ".join(
    f"{name} bigint" for name in (*BASE_COUNTS, "n_characters", "n_plain_words")
)
_METRICS_SCHEMA = (
    f"{_COUNT_FIELDS}, nearest_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of them in repeated n-grams. A histogram is only checked if it has at least ``min_characters`` or
    ``min_plain_words`` samples. Small samples deviate from the reference by chance, so each squared distance
    threshold is increased by the corresponding ``noise`` divided by the sample size.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_characters: int = 80
    max_char_distance: float = 0.15
    char_noise: float = 6.0
    min_plain_words: int = 40
    max_word_distance: float = 0.3
    word_noise: float = 6.0


def jensen_shannon_distances(
    histograms: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of counts and the reference distribution."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    probs = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    divergence = (
        entropy((probs + reference) / 2) - (entropy(probs) + entropy(reference)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


@dataclass
class LanguageReference:
    """A language's distributions over character classes and hashed ``common_words`` (last bin: all other words)."""

    lang: str | None
    char_shares: np.ndarray
    common_words: np.ndarray
    word_shares: np.ndarray


def _median_character_shares(docs: DataFrame) -> dict[str | None, np.ndarray]:
    """Return each character class's median share per language, which is robust to a minority of junk documents.

    Shares are rounded up to thousandths, so the exact median needs only about a thousand counters.
    """

    def compute_per_mille(texts: Chunk) -> dict:
        counts = character_histograms(texts)
        return dict(
            zip(
                CHARACTER_CLASSES,
                np.ceil(1000 * counts.T / np.maximum(counts.sum(axis=1), 1)),
            )
        )

    shares = make_text_udf(
        compute_per_mille, ", ".join(f"{name} double" for name in CHARACTER_CLASSES)
    )("text")
    shares_df = docs.select("lang", shares.alias("shares"))
    medians = shares_df.groupBy("lang").agg(
        array(*(median(f"shares.{name}") for name in CHARACTER_CLASSES))
    )
    return {lang: np.array(row) / max(sum(row), 1) for lang, row in medians.collect()}


def fit_references(
    docs: DataFrame, n_common_words: int = 32, min_words: int = 1000
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` value, including null, whose documents total at least ``min_words`` words."""
    docs = docs.select(col("lang").cast("string"), "text").where(col("text") != "")
    counts = count_keys(docs, lambda texts: Words(texts, ALPHANUMERIC).hashes(), "lang")
    with scratch_scope():
        counts = materialize(counts)
        rank = row_number().over(
            Window.partitionBy("group").orderBy(desc("total"), "key")
        )
        lang_totals = dict(
            counts.groupBy("group")
            .agg(F.sum("total"))
            .orderBy("group")
            .head(MAX_LANGUAGES + 1)
        )
        if len(lang_totals) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        top_words = counts.withColumn("place", rank).where(
            col("place") <= n_common_words
        )
        top_words = dict(
            top_words.groupBy("group")
            .agg(array_sort(collect_list(array("key", "total"))))
            .collect()
        )

    char_shares = _median_character_shares(docs)
    references = []
    for lang in (lang for lang, n_words in lang_totals.items() if n_words >= min_words):
        hashes, word_counts = np.array(top_words[lang]).T
        word_shares = (
            np.r_[word_counts, lang_totals[lang] - word_counts.sum()]
            / lang_totals[lang]
        )
        references.append(
            LanguageReference(
                lang, char_shares[lang], hashes.astype(np.uint64), word_shares
            )
        )
    return references


def _word_distances(words: Words, references: list[LanguageReference]) -> np.ndarray:
    vocab = pd.Index(
        np.unique(np.concatenate([reference.common_words for reference in references]))
    )
    codes = vocab.get_indexer(words.hashes())
    flat_idx, counts = np.unique(
        (parent_indices(words.counts) * len(vocab) + codes)[codes >= 0],
        return_counts=True,
    )
    text_idx, codes = np.divmod(flat_idx, len(vocab))
    distances = []
    for reference in references:
        histograms = np.zeros((len(words.counts), len(reference.word_shares)))
        histograms[
            text_idx, pd.Index(reference.common_words).get_indexer(vocab)[codes]
        ] = counts
        histograms[:, -1] = words.counts - histograms[:, :-1].sum(axis=1)
        distances.append(jensen_shannon_distances(histograms, reference.word_shares))
    return np.array(distances)


def measure(texts: Chunk, references: list[LanguageReference]) -> dict:
    """Compute each text's counts, nearest language and distances to it. An empty histogram has a null distance."""
    char_counts = character_histograms(texts)
    words = Words(texts, ALPHANUMERIC)
    n_characters = char_counts.sum(axis=1)
    counts = base_counts(texts) | {
        "n_characters": n_characters,
        "n_plain_words": words.counts,
    }
    if not references:
        return counts | dict.fromkeys(
            ("nearest_lang", "char_distance", "word_distance"), [None] * len(texts)
        )
    char_distances = np.array(
        [jensen_shannon_distances(char_counts, ref.char_shares) for ref in references]
    )
    word_distances = _word_distances(words, references)
    nearest = (char_distances**2 + word_distances**2).argmin(axis=0)
    text_idx = np.arange(len(texts))
    return counts | {
        "nearest_lang": [
            references[index].lang if size else None
            for index, size in zip(nearest, n_characters)
        ],
        "char_distance": np.ma.masked_where(
            n_characters == 0, char_distances[nearest, text_idx]
        ),
        "word_distance": np.ma.masked_where(
            words.counts == 0, word_distances[nearest, text_idx]
        ),
    }


def _build_quality_columns(
    references: list[LanguageReference], thresholds: QualityThresholds
) -> dict[str, Column]:
    metrics = make_text_udf(lambda texts: measure(texts, references), _METRICS_SCHEMA)(
        "text"
    )

    def is_outlier(
        distance_field: str,
        size_field: str,
        min_size: int,
        max_distance: float,
        noise: float,
    ) -> Column:
        exceeds_threshold = (
            metrics[distance_field] ** 2 - max_distance**2
        ) * metrics[size_field] > noise
        return ((metrics[size_field] >= min_size) & exceeds_threshold).eqNullSafe(True)

    is_char_outlier = is_outlier(
        "char_distance",
        "n_characters",
        thresholds.min_characters,
        thresholds.max_char_distance,
        thresholds.char_noise,
    )
    is_word_outlier = is_outlier(
        "word_distance",
        "n_plain_words",
        thresholds.min_plain_words,
        thresholds.max_word_distance,
        thresholds.word_noise,
    )
    is_repetitive = (
        100 * metrics["n_repeat_words"]
        > thresholds.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < thresholds.min_words) | is_repetitive
    return {
        **{name: metrics[name] for name in BASE_COUNTS},
        "base_failed": base_failed,
        "kept": ~(base_failed | is_char_outlier | is_word_outlier),
        **{
            name: metrics[name]
            for name in ("nearest_lang", "char_distance", "word_distance")
        },
    }


def with_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the base counts, ``base_failed``, ``kept``, ``nearest_lang``, ``char_distance`` and ``word_distance``.

    Null or empty text fails the base rules. If ``references`` is empty, only the base rules apply.
    """
    return docs.withColumns(_build_quality_columns(references, thresholds))


def drop_low_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that :func:`with_quality` marks as ``kept``."""
    return docs.where(_build_quality_columns(references, thresholds)["kept"])


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against language references fitted on the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return with_quality(docs.select("doc_id", "text"), fit_references(docs)).drop(
        "text"
    )
