"""Test that importance weights are target-to-raw likelihood ratios and that sampling is proportional to them."""

from collections import Counter

import numpy as np
import pytest

from meteo_spark.llm.importance import (
    fit_log_ratios,
    gumbel_ranks,
    hashed_ngrams,
    resample,
    run_importance_resampling,
)
from meteo_spark.llm.tables import read_table
from tests.llm.corpus import collect_by_id, doc, stored, table


def ngram_buckets(text, n_buckets):
    return hashed_ngrams([text.encode()], n_buckets)[1]


def test_ngrams_are_unigrams_and_bigrams_of_words_and_punctuation():
    assert len(ngram_buckets("Well, well!! done", 1 << 20)) == 5 + 4
    assert len(set(ngram_buckets("Well, well!! done", 1 << 20))) == 4 + 4


def test_weight_is_target_to_raw_likelihood_ratio(spark):
    texts = ["a b a c", "b b d", "a c"]
    docs = table(
        spark, "documents", [doc(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    raw = Counter(np.concatenate([ngram_buckets(text, 64) for text in texts]))
    target = Counter(ngram_buckets(texts[0], 64))
    ranks = gumbel_ranks(
        docs, fit_log_ratios(docs, docs.filter("doc_id = 0"), 64, smoothing=1)
    ).collect()
    for row in ranks:
        buckets = ngram_buckets(texts[row.key.doc_id], 64)
        ratios = [
            (target[i] / target.total() + 1 / raw.total())
            / ((raw[i] + 1) / raw.total())
            for i in buckets
        ]
        assert row.log_weight == pytest.approx(np.log(ratios).sum())
    assert [row.rank for row in sorted(ranks, key=lambda row: -row.gumbel_key)] == [
        0,
        1,
        2,
    ]


def test_sampling_is_proportional_to_weights(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'heavy', '') AS text"
    )
    log_ratios = np.full(8, np.log(3) / 2)
    sampled = gumbel_ranks(docs, log_ratios).filter("rank < 1000").collect()
    assert len(sampled) == 1000
    assert np.mean([row.key.doc_id % 2 == 0 for row in sampled]) == pytest.approx(
        0.745, abs=0.04
    )


def test_held_out_low_quality_documents_rank_last(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    labels = stored(sample_dir, "labels")
    target_df = docs.filter(
        docs.doc_id.isin(
            [key for key, row in labels.items() if row["quality"] and key % 2]
        )
    )
    ranks = {
        row.key.doc_id: row.rank
        for row in gumbel_ranks(docs, fit_log_ratios(docs, target_df)).collect()
    }
    good_ranks, junk_ranks = (
        [
            ranks[key]
            for key, row in labels.items()
            if row["quality"] == q and key % 2 == 0
        ]
        for q in (1, 0)
    )
    assert np.less.outer(good_ranks, junk_ranks).mean() > 0.97


def test_handles_edge_case_and_empty_tables(spark, corpus_dir, no_corpus_dir):
    rows = collect_by_id(run_importance_resampling(spark, corpus_dir))
    assert rows.keys() == stored(corpus_dir, "documents").keys()
    assert (rows[0].n_ngrams, rows[0].log_weight) == (0, 0)
    assert sum(row.selected for row in rows.values()) == round(len(rows) * 30 / 32)
    assert run_importance_resampling(spark, no_corpus_dir).collect() == []


def test_resample_returns_exactly_k_unchanged_rows(unruly_docs):
    sampled = Counter(
        resample(unruly_docs, unruly_docs.filter("lang = 'en'"), 70).collect()
    )
    assert sampled.total() == 70 and sampled <= Counter(unruly_docs.collect())
