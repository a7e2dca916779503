"""Test quality metrics against a Python reference, and that the divergence filter rejects junk but keeps prose."""

import math
from collections import Counter

import numpy as np
import pytest

from meteo_spark.llm.divergence import (
    fit_references,
    jensen_shannon_distances,
    run_quality_rules,
    with_quality,
)
from tests.llm.corpus import (
    LANGUAGES,
    collect_by_id,
    doc,
    generate_text,
    stored,
    table,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def references(unruly_docs):
    return fit_references(unruly_docs)


def test_jensen_shannon_distances():
    distances = jensen_shannon_distances(
        np.array([[3, 3, 0], [0, 0, 5], [1, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


@pytest.mark.parametrize("tables", ["sample_dir", "corpus_dir", "no_corpus_dir"])
def test_quality_rules_match_reference_counts_and_labels(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_by_id(run_quality_rules(spark, data_dir))
    docs = stored(data_dir, "documents")
    assert {key: row[1:7] for key, row in rows.items()} == {
        key: reference_counts(row["text"]) for key, row in docs.items()
    }
    assert not any(row.kept and row.base_failed for row in rows.values())
    labels = {
        key: row["quality"]
        for key, row in stored(data_dir, "labels").items()
        if key in rows
    }
    confusion_matrix = Counter(
        (quality, rows[key].kept)
        for key, quality in labels.items()
        if not rows[key].base_failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_each_histogram_rejects_junk_above_its_minimum_length(spark, references):
    # The junk samples are synthetic.
    keywords = [
        word
        for word in generate_text(1, 900).split()
        if word.rstrip(".") not in LANGUAGES["en"][0]
    ]
    expected = {
        generate_text(1, 200): True,
        generate_text(1, 200, "de"): True,
        generate_text(1, 100) + " " + generate_text(1, 100, "de"): True,
        generate_text(1, 200).upper(): False,
        generate_text(1, 200).replace(" ", "### "): False,
        " ".join(keywords): False,
        " ".join(keywords[:30]): True,
        " ".join("ABCDEFGHIJKLMNOPQRST"): True,
        " ".join("ABCDEFGHIJKLMNOPQRS"): False,
    }
    rows = with_quality(
        table(spark, "documents", [doc(1, text, None) for text in expected]), references
    ).collect()
    assert {row.text: row.kept for row in rows} == expected
    assert [row.nearest_lang for row in rows[:2]] == ["en", "de"]


def test_handles_edge_case_rows(unruly_docs, references):
    for language_references in (references, []):
        rows = with_quality(unruly_docs, language_references).collect()
        assert len(rows) == unruly_docs.count()
        assert [row.kept for row in rows if row.doc_id == 50] == [True] * 3
        assert {
            (row.n_words, row.kept, row.char_distance) for row in rows if not row.text
        } == {(0, False, None)}
