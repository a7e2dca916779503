"""Test the segmentation lattice against brute-force enumeration, and language ID on held-out documents."""

import math
import zlib

import numpy as np
import pytest

from meteo_spark.llm.language_id import fit_identifier, run_language_id, with_language
from meteo_spark.llm.piece_lattice import MAX_WORD_BYTES, Lattice, PieceTrie
from tests.llm.corpus import collect_by_id, doc, generate_text, stored, write_corpus

PIECES = [b"a", b"b", b"c", b"ab", b"bab", b"abab", b"cc"]


def segmentations(word):
    if not word:
        return [[]]
    prefix_indices = (
        index for index, piece in enumerate(PIECES) if word.startswith(piece)
    )
    return [
        [index, *rest]
        for index in prefix_indices
        for rest in segmentations(word[len(PIECES[index]) :])
    ]


def build_lattice(words):
    lengths = np.array([len(word) for word in words])
    return Lattice(
        PieceTrie(PIECES),
        np.frombuffer(b"".join(words), np.uint8),
        np.cumsum(lengths) - lengths,
        lengths,
    )


def test_forward_and_backward_match_enumeration():
    words = [b"abab", b"c", b"ababccab", b"ba", b"cccc"]
    word_counts = np.array([1, 2, 3, 4, 5])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    likelihoods, counts = [], np.zeros(len(PIECES))
    for word, count in zip(words, word_counts):
        paths = [(path, probabilities[path].prod()) for path in segmentations(word)]
        likelihoods.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            counts += (
                count
                * probability
                / likelihoods[-1]
                * np.bincount(path, minlength=len(PIECES))
            )
    assert build_lattice(words).log_likelihoods(probabilities) == pytest.approx(
        np.log(likelihoods)
    )
    assert build_lattice(words).expected_counts(
        probabilities, word_counts
    ) == pytest.approx(counts)


def test_least_likely_word_does_not_underflow():
    log_likelihoods = build_lattice([b"a" * MAX_WORD_BYTES]).log_likelihoods(
        np.full(len(PIECES), 1e-8)
    )
    assert log_likelihoods == pytest.approx([MAX_WORD_BYTES * math.log(1e-8)])


def test_held_out_accuracy(spark, sample_dir):
    rows = collect_by_id(run_language_id(spark, sample_dir))
    docs = stored(sample_dir, "documents")
    held_out = [key for key in docs if zlib.crc32(str(key).encode()) % 4 == 2]
    assert rows.keys() == docs.keys() and sorted(
        key for key in rows if rows[key].held_out
    ) == sorted(held_out)
    assert (
        np.mean([rows[key].lang_pred == docs[key]["lang"] for key in held_out]) > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows.values())


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    languages = [
        "de" if zlib.crc32(str(key).encode()) % 4 == 2 else "en" for key in range(12)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            doc(n, generate_text(n, 50, lang), lang) for n, lang in enumerate(languages)
        ],
    )
    assert "de" in languages and {
        row.lang_pred for row in run_language_id(spark, data_dir).collect()
    } == {"en"}


def test_handles_edge_case_rows(unruly_docs):
    result = with_language(
        unruly_docs, fit_identifier(unruly_docs, iterations=1)
    ).collect()
    assert len(result) == unruly_docs.count()
    for row in result:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score) == ("und", 0)
        elif row.doc_id not in (4, 6, 7, 8, 9):
            assert row.lang_pred == (row.lang or "en") and row.score > 0.99


def test_language_is_undetermined_without_training_labels(
    spark, unruly_docs, no_corpus_dir
):
    model = fit_identifier(unruly_docs.filter("lang IS NULL"))
    assert with_language(unruly_docs, model).select(
        "lang_pred", "score"
    ).distinct().collect() == [("und", 0)]
    assert run_language_id(spark, no_corpus_dir).collect() == []
