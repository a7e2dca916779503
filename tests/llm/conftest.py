"""Corpus fixtures shared by the training-data operator tests."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    edge_case_documents,
    doc,
    generate_text,
    table,
    write_corpus,
)

# Column names that the operators also use, for testing name collisions.
CLASHING_NAMES = "key row size kept score shard slot copies repeat found spans items count stays group _range a".split()


@pytest.fixture(scope="session")
def corpus_dir(spark, tmp_path_factory):
    page = f"<nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>{generate_text(1, 300)}</p></article>"
    pages = [
        *(
            (page_id, f"https://www.example.org/{page_id % 2}", page)
            for page_id in range(4)
        ),
        *((page_id, "http://example.org/short", "<p>short</p>") for page_id in (4, 5)),
        (6, None, None),
        (7, "", ""),
        (8, "http://exämple.org/a b\r\nWARC-Type: x", "é" * 500),
        (9, "no address", "é" * 500),
        (10, None, "\r\n\r\nWARC/1.1\r\n\r\n" * 20_000),
    ]
    excerpts = [
        generate_text(3, 61).split()[5:30],
        generate_text(4, 68).split()[:12],
        generate_text(4, 68).split()[8:20],
        ["日本語", "😀"],
    ]
    benchmark = [(9 + n, ", ".join(words).upper()) for n, words in enumerate(excerpts)]
    benchmark += [(1, "again " * 11), (2, None), (3, "?")]
    labels = [
        *((doc_id, 1, 0) for doc_id in range(100, 130)),
        (8, 0, None),
        (5, None, 1),
        (999, 0, 0),
    ]
    tables = {
        "documents": edge_case_documents(),
        "pages": pages,
        "benchmark": benchmark,
        "labels": labels,
    }
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def no_corpus_dir(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no_corpus"))


@pytest.fixture(scope="session")
def unruly_docs(spark):
    """Return edge-case documents with duplicate rows, null and reused IDs, and extra columns with colliding names."""
    duplicate_doc = doc(50, generate_text("repeated", 60))
    null_id_doc = doc(None, generate_text("nameless", 60))
    same_id_docs = [doc(51, generate_text(seed, 60)) for seed in ("one", "other")]
    docs = table(
        spark,
        "documents",
        [
            *edge_case_documents(),
            *[duplicate_doc] * 3,
            *[null_id_doc] * 2,
            *same_id_docs,
            (None,) * 5,
        ],
    )
    return docs.withColumns({name: lit(f"own {name}") for name in CLASHING_NAMES})
