"""Select documents that resemble a target corpus using importance resampling.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A bag-of-n-grams
model over hashed unigrams and bigrams is fitted to each of the target and raw corpora. A document's
importance weight is its likelihood ratio under the two models. Taking the top k documents by log weight
plus Gumbel noise samples without replacement in proportion to these weights (the Gumbel top-k trick).
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, count_if, desc, lit, log

from meteo_spark.llm.batches import Chunk, count_keys, collect_totals, make_text_udf
from meteo_spark.llm.rows import (
    join_decisions,
    one_per_row,
    row_key,
    uniform,
    with_running_totals,
)
from meteo_spark.llm.tables import read_table
from meteo_spark.llm.words import (
    LOWER_CASE,
    NOT_ALPHANUMERIC,
    SPACE,
    Words,
    hash_spans,
    hash_ngram_windows,
    parent_indices,
)
from meteo_spark.operators.joins import broadcast_if_small
from meteo_spark.storage import materialize

# Character class of each byte: 0 for a space, 1 for punctuation, 2 for letters and digits.
_BYTE_KINDS = bytes(
    0 if code == SPACE else 1 if code in NOT_ALPHANUMERIC else 2 for code in range(256)
)


def hashed_ngrams(texts: Chunk, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram. Tokens are words or punctuation runs."""
    words = Words(texts, LOWER_CASE)
    byte_classes = np.frombuffer(words.data.tobytes().translate(_BYTE_KINDS), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    token_indices = np.flatnonzero(byte_classes[boundaries])
    starts = boundaries[token_indices]
    token_counts = np.diff(np.searchsorted(starts, words.text_starts))
    unigrams = hash_spans(words.data, starts, boundaries[token_indices + 1] - starts)
    bigram_text_indices, _, bigrams = hash_ngram_windows(unigrams, token_counts, 2)
    buckets = (np.concatenate([unigrams, bigrams]) >> 32) * n_buckets >> 32
    return np.concatenate(
        [parent_indices(token_counts), bigram_text_indices]
    ), buckets.astype(np.int32)


def fit_log_ratios(
    raw: DataFrame, target: DataFrame, n_buckets: int = 1 << 16, smoothing: float = 50
) -> np.ndarray:
    """Compute each bucket's log probability ratio of ``target`` to ``raw``, using all texts in both corpora.

    Additive smoothing limits the influence of rare buckets: the raw model gets ``smoothing`` pseudocounts per
    bucket, and the target model's are scaled to its size. If either corpus has no text, all log ratios are 0.
    """
    raw_counts, target_counts = (
        collect_totals(
            count_keys(docs, lambda texts: hashed_ngrams(texts, n_buckets)[1]),
            n_buckets,
        )
        for docs in (raw, target)
    )
    if not (raw_counts.any() and target_counts.any()):
        return np.zeros(n_buckets)
    return np.log(
        (target_counts * (raw_counts.sum() / target_counts.sum()) + smoothing)
        / (raw_counts + smoothing)
    )


def gumbel_ranks(docs: DataFrame, log_ratios: np.ndarray, seed: int = 0) -> DataFrame:
    """Rank documents for sampling, returning ``key``, ``n_ngrams``, ``log_weight``, ``gumbel_key`` and ``rank``.

    For any k, rows with ``rank < k`` form a sample of size k. A text without tokens has weight 1. Ties are
    broken by ascending id, nulls first, and duplicate rows get consecutive ranks.
    """

    def compute_log_weights(texts: Chunk) -> dict:
        text_indices, buckets = hashed_ngrams(texts, len(log_ratios))
        return {
            "n_ngrams": np.bincount(text_indices, minlength=len(texts)),
            "log_weight": np.bincount(text_indices, log_ratios[buckets], len(texts)),
        }

    weights = make_text_udf(compute_log_weights, "n_ngrams bigint, log_weight double")(
        "text"
    )
    scored = docs.select(row_key("text").alias("key"), weights.alias("weights")).select(
        "key", "weights.*"
    )
    perturbed = materialize(scored).withColumn(
        "gumbel_key", col("log_weight") - log(-log(uniform(seed, "key")))
    )
    return with_running_totals(
        perturbed, [desc("gumbel_key"), "key"], rank=one_per_row()
    )


def resample(docs: DataFrame, target: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Sample ``k`` documents weighted to resemble ``target``, or return all documents if there are fewer."""
    ranks = gumbel_ranks(docs, fit_log_ratios(docs, target), seed)
    sample_counts = ranks.groupBy("key").agg(
        count_if(col("rank") < k).alias("n_drawn"), count("*").alias("n_rows")
    )
    joined = join_decisions(docs, row_key("text"), sample_counts.filter("n_drawn > 0"))
    return joined.filter(col("repeat") < col("n_drawn")).select("row.*")


def run_importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document against those labelled high-quality and not toxic, and flag the sample as ``selected``.

    The sampling fraction is the fraction of labelled documents that are high-quality. Without labels,
    the whole corpus is selected.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    target_ids = labels.filter(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    ).select("doc_id")
    target = docs.join(broadcast_if_small(target_ids), "doc_id", "left_semi")
    sample_fraction = labels.agg(coalesce(avg("quality"), lit(1.0))).first()[0]
    is_selected = col("rank") < round(sample_fraction * docs.count())
    return gumbel_ranks(docs, fit_log_ratios(docs, target)).select(
        "key.doc_id",
        "n_ngrams",
        "log_weight",
        "gumbel_key",
        "rank",
        is_selected.alias("selected"),
    )
