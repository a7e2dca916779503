"""Test that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from meteo_spark.storage import materialize
from tests.llm.corpus import split_words


def test_each_stage_transforms_edge_case_documents(spark, corpus_dir, unruly_docs):
    docs = unruly_docs
    id_counts = [Counter(row.doc_id for row in unruly_docs.collect())]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        rows = docs.collect()
        id_counts.append(Counter(row.doc_id for row in rows))
        assert docs.columns == unruly_docs.columns
    original, filtered, deduplicated, decontaminated, mixed, sharded = id_counts
    assert (original - filtered).keys() == {*range(10), 13, None}
    assert filtered - deduplicated == {12: 1, 50: 2, 51: 1}
    assert deduplicated - decontaminated == {103: 1, 104: 1}
    assert (
        mixed.keys() < decontaminated.keys()
        and max(count for doc_id, count in mixed.items() if doc_id is not None) == 3
    )
    assert sharded == mixed and len({(row.shard, row.slot) for row in rows}) == len(
        rows
    )
    assert all(
        row.kept == "own kept" and len(split_words(row.text)) >= 20 for row in rows
    )


def test_empty_corpus(spark, no_corpus_dir):
    result = corpus_pipeline.run(spark, no_corpus_dir)
    assert (
        result.columns
        == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
        and result.isEmpty()
    )
