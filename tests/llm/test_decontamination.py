"""Test FM-index search against a linear scan, and that contamination spans cover only benchmark matches."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meteo_spark.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
    run_benchmark_contamination,
)
from meteo_spark.llm.decontamination_sql import BENCHMARK_CONTAMINATION
from meteo_spark.llm.fm_index import FmIndex, suffix_array
from tests.llm.corpus import assert_matches_sql, doc, generate_text, table

TEXTS = [
    "é One, TWO three four! five é six seven",
    "one two",
    "three seven eight",
    None,
]
DOCS = [doc(doc_id, text) for doc_id, text in enumerate(TEXTS, 1)]
SYMBOLS = st.integers(1, 5)
ITEMS = [
    (10, "one two three"),
    (9, "two three four"),
    (9, "seven"),
    (None, "eight"),
    (5, "four five six"),
]


@settings(deadline=None, database=None)
@given(
    st.lists(SYMBOLS, max_size=150),
    st.lists(st.lists(SYMBOLS, min_size=1, max_size=4), min_size=1),
)
def test_index_finds_every_occurrence(symbols, phrases):
    symbols = [*symbols, 5]
    terminated = [*symbols, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    index = FmIndex(np.array(symbols), sample_step=5)
    lengths = np.array([len(phrase) for phrase in phrases])
    rows, counts = index.search(
        np.concatenate(phrases), np.cumsum(lengths) - lengths, lengths
    )
    for phrase, row, count in zip(phrases, rows, counts):
        expected = [
            i for i in range(len(symbols)) if symbols[i : i + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize("tables", ["sample_dir", "corpus_dir", "no_corpus_dir"])
def test_contamination_matches_sql_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        run_benchmark_contamination(spark, data_dir), data_dir, BENCHMARK_CONTAMINATION
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 1, "block_bytes": 14}], ids=["at once", "in pieces"]
)
def test_spans_are_merged_within_a_document_only(spark, sizes):
    docs = table(spark, "documents", DOCS + DOCS[:1]).coalesce(1)
    rows = find_contamination(
        docs, table(spark, "benchmark", ITEMS), width=3, **sizes
    ).collect()
    expected_first = (1, 9, 5, [(1, 5, 2, 21), (8, 9, 34, 39)], ["10", "9"])
    expected_rest = [
        (2, 2, 0, [], []),
        (3, 3, 2, [(1, 3, 6, 17)], ["9"]),
        (4, 0, 0, [], []),
    ]
    assert sorted((row.row.doc_id, *row[1:]) for row in rows) == [
        expected_first,
        expected_first,
        *expected_rest,
    ]


def test_cut_contamination_preserves_clean_text(spark):
    cleaned_df = cut_contamination(
        table(spark, "documents", DOCS), table(spark, "benchmark", ITEMS), width=3
    )
    assert sorted(cleaned_df.collect()) == [
        doc(1, "é ! five é six "),
        DOCS[1],
        doc(3, "three "),
        DOCS[3],
    ]


def test_drop_contaminated_preserves_clean_edge_case_rows(spark, unruly_docs):
    rows = unruly_docs.collect()
    last_words = " ".join(generate_text("long", 60_000).split()[-10:])
    cleaned_df = drop_contaminated(
        unruly_docs, table(spark, "benchmark", [(1, last_words)])
    )
    assert Counter(cleaned_df.collect()) == Counter(
        row for row in rows if row.doc_id != 10
    )
    assert drop_contaminated(unruly_docs, table(spark, "benchmark", [])).count() == len(
        rows
    )
