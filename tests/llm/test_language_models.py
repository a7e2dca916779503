"""Test the attention model's causality, normalization and gradients, and the unigram baseline against a reference."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from meteo_spark.llm.attention import AttentionNetwork
from meteo_spark.llm.attention_lm import (
    AttentionConfig,
    fit_attention_model,
    run_language_model_scores,
    with_attention_score,
)
from meteo_spark.llm.subwords import ContextWindows, SubwordTokenizer
from meteo_spark.llm.tables import read_table
from meteo_spark.llm.tree_softmax import MAX_LOGIT, exponentiate
from meteo_spark.llm.unigram_lm import with_unigram_score
from meteo_spark.llm.vocabulary import read_pieces
from tests.llm.corpus import collect_by_id, split_lowercase_words, stored
from tests.llm.gradients import assert_gradients_match, random_weights_like

N_TOKENS = 300


def reference_baseline(training_texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    total = counts.total()

    def score(text):
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        log_probability = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        return (
            len(token_counts),
            sum(count > 0 for count in token_counts),
            total,
            pytest.approx(log_probability, rel=1e-9),
        )

    return score


@pytest.fixture(scope="module")
def network():
    untrained = AttentionNetwork.untrained(
        1 / np.arange(1, N_TOKENS + 1) ** 1.5, width=4, seed=0
    )
    return AttentionNetwork(untrained.tree, random_weights_like(untrained.weights))


def test_probabilities_are_normalized_and_causal(network):
    windows = np.array([[5, 200, 17, token, 3] for token in range(N_TOKENS)])
    log_probabilities = network.log_probabilities(windows, np.ones((N_TOKENS, 4), bool))
    assert np.exp(log_probabilities[:, 2]).sum() == pytest.approx(1, abs=1e-3)
    assert (
        np.ptp(log_probabilities[:, :2], axis=0) == pytest.approx(0)
        and np.ptp(log_probabilities[:, 3]) > 0
    )


def test_float32_exp_has_bounded_error_and_preserves_normalization(network):
    logits = np.linspace(-MAX_LOGIT, MAX_LOGIT, 10_001, dtype=np.float32)
    ratios = exponentiate(logits.copy()) / np.exp(logits)
    assert 0.9999 < ratios.min() and ratios.max() < 1.062
    float32_network = AttentionNetwork(
        network.tree,
        {name: w.astype(np.float32) for name, w in network.weights.items()},
    )
    windows = np.array([[5, 200, 17, token] for token in range(N_TOKENS)])
    last_log_probabilities = float32_network.log_probabilities(
        windows, np.ones((N_TOKENS, 3), bool)
    )[:, 2]
    assert np.exp(last_log_probabilities).sum() == pytest.approx(1, abs=1e-3)


def test_unscored_tokens_still_provide_context(network):
    windows = np.random.default_rng(0).integers(N_TOKENS, size=(9, 7))
    score_mask = np.ones((9, 6), bool)
    suffix_mask = score_mask & (np.arange(6) >= 2)
    expected = network.log_probabilities(windows, score_mask) * suffix_mask
    assert network.log_probabilities(windows, suffix_mask) == pytest.approx(expected)


@pytest.mark.parametrize("n_context", [0, 2])
def test_gradients_match_finite_differences(network, n_context):
    rng = np.random.default_rng(0)
    windows = rng.zipf(1.3, (30, 7)) % N_TOKENS
    score_mask = rng.random((30, 6)) < 0.8
    score_mask[:, :n_context] = False

    def loss(weights):
        return (
            -AttentionNetwork(network.tree, weights)
            .log_probabilities(windows, score_mask)
            .sum()
        )

    assert_gradients_match(
        network.weights, network.gradients(windows, score_mask), loss
    )


@pytest.mark.parametrize("overlap", [0, 3])
def test_windows_score_each_token_once_with_its_context(overlap):
    counts = np.arange(1, 30)
    tokens = np.concatenate([[*range(1, count), 0] for count in counts])
    windows, score_mask = map(
        np.vstack, zip(*ContextWindows(tokens, counts, 0, 8, overlap).batches(5))
    )
    assert (
        windows[:, 1:][score_mask].tolist() == tokens.tolist()
        and score_mask.any(axis=1).all()
    )
    assert (score_mask.argmax(axis=1) == np.where(windows[:, 0] == 0, 0, overlap)).all()


def test_subwords_decode_to_normalized_text():
    pieces = read_pieces()
    texts = ["", "The  THE\nnaïve   日本語😀 <|endoftext|>", "x" * 500, " "]
    ids, counts = SubwordTokenizer(pieces).encode([text.encode() for text in texts])
    decoded = [
        b"".join([*pieces, b"$"][token] for token in tokens)
        for tokens in np.split(ids, np.cumsum(counts)[:-1])
    ]
    assert [text.decode() for text in decoded] == [
        "".join(f" {word}" for word in split_lowercase_words(t)) + "$" for t in texts
    ]


@pytest.mark.parametrize("tables", ["corpus_dir", "no_corpus_dir"])
def test_baseline_matches_python_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_by_id(run_language_model_scores(spark, data_dir))
    docs = stored(data_dir, "documents")
    held_out = {key: zlib.crc32(str(key).encode()) % 7 == 2 for key in docs}
    baseline = reference_baseline(
        row["text"] for key, row in docs.items() if not held_out[key]
    )
    assert rows.keys() == docs.keys()
    for key, row in rows.items():
        assert (
            row[1:6] == (held_out[key], *baseline(docs[key]["text"]))
            and -math.inf < row.score < 0
        )


def test_training_improves_held_out_scores(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    held_out = [
        text.encode()
        for text, in docs.filter("doc_id % 7 = 0").select("text").collect()
    ]
    trained, unigram = (
        fit_attention_model(docs.filter("doc_id % 7 > 0"), settings=config)
        for config in (AttentionConfig(), AttentionConfig(learning_rate=0, phases=1))
    )
    scores = trained.score(held_out)["score"]
    assert scores.sum() > 0.8 * unigram.score(held_out)["score"].sum()
    assert trained.score(held_out[5:6])["score"] == pytest.approx(scores[5:6], rel=1e-6)


def test_scores_edge_case_rows_when_most_words_use_join_lookup(unruly_docs):
    train_df = unruly_docs.filter("lang = 'en'")
    docs = with_attention_score(
        unruly_docs, fit_attention_model(train_df, settings=AttentionConfig(phases=1))
    )
    rows = with_unigram_score(
        docs.selectExpr("*", "text AS original"), train_df, max_frequent=50
    ).collect()
    baseline = reference_baseline(row.text for row in train_df.collect())
    assert len(rows) == unruly_docs.count()
    for row in rows:
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
        ) == baseline(row.original)
        assert row.score < 0 and row.n_subwords >= row.n_tokens and row.key == "own key"
