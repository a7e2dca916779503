"""Test that targets respect the weights and upsampling cap, and each source is within one document of its target."""

import math
from collections import Counter

import pytest

from meteo_spark.llm.mixing import mix, plan_mix, assign_cyclic_weights, run_source_mix
from tests.llm.corpus import (
    collect_by_id,
    doc,
    stored,
    table,
    split_words,
    write_corpus,
)


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while weights:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name, weight in weights.items()
            if budget_per_weight * weight > 3 * sizes[name]
        ]
        for name in over_cap or list(weights):
            targets[name] = min(budget_per_weight * weights.pop(name), 3 * sizes[name])
    return targets


@pytest.fixture(scope="module")
def lopsided_dir(spark, tmp_path_factory):
    """Write a skewed corpus where one source's excess budget pushes another over its cap, and one has no words."""
    sources = {
        "A": (2, 5),
        "B": (16, 5),
        "a": (200, 5),
        "z": (2, 0),
        "é": (100, 3),
        None: (10, 4),
    }
    rows = [
        (" w" * size, name)
        for name, (count, size) in sources.items()
        for _ in range(count)
    ]
    documents = [
        doc(doc_id, text, source=name) for doc_id, (text, name) in enumerate(rows)
    ]
    return write_corpus(tmp_path_factory.mktemp("lopsided"), documents=documents)


@pytest.mark.parametrize(
    "tables", ["sample_dir", "corpus_dir", "lopsided_dir", "no_corpus_dir"]
)
def test_mix_meets_source_targets(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_by_id(run_source_mix(spark, data_dir))
    docs = stored(data_dir, "documents")
    sizes = Counter()
    assert rows.keys() == docs.keys()
    for key, row in docs.items():
        assert rows[key].size == len(split_words(row["text"]))
        sizes[row["source"]] += rows[key].size
    for source, target in reference_targets(sizes).items():
        source_rows = [
            rows[key] for key, row in docs.items() if row["source"] == source
        ]
        rate = round(target / max(sizes[source], 1), 9)
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.taken in (math.floor(rate) * row.size, math.ceil(rate) * row.size)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) + 1e-6
        )


def test_edge_case_mix_matches_plan_regardless_of_partitioning(unruly_docs):
    weights = assign_cyclic_weights(unruly_docs)
    plan = plan_mix(unruly_docs, weights, 2).collect()
    mixed = mix(unruly_docs.repartition(5), weights, 2).collect()
    assert Counter(row.doc_id for row in mixed) == Counter(
        row.key.doc_id for row in plan for _ in range(row.copies)
    )
    assert set(mixed) <= set(unruly_docs.collect())


def test_custom_weights_exclude_unlisted_sources(spark):
    docs = table(
        spark, "documents", [doc(n, "two words", source="ab"[n % 2]) for n in range(40)]
    )
    mixed = mix(
        docs, spark.sql("SELECT 'a' AS source, 0.5 AS weight"), budget_share=0.75
    ).collect()
    assert {row.source for row in mixed} == {"a"} and Counter(
        Counter(mixed).values()
    ) == {1: 10, 2: 10}
