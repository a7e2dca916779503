"""Test components against an all-pairs comparison, including dense clusters the LSH forest alone can't resolve."""

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from meteo_spark.llm.crowds import merge_linked_components
from meteo_spark.llm.lsh_forest import LshForestConfig
from meteo_spark.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    run_near_duplicates,
)
from meteo_spark.llm.near_duplicates_sql import NEAR_DUPLICATES
from meteo_spark.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    assert_matches_sql,
    doc,
    split_lowercase_words,
    generate_text,
    table,
)


def reference_components(texts):
    tokenized = [split_lowercase_words(text) for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return dict(enumerate(labels))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_clusters():
    rng = Random(0)
    texts = [
        generate_text("star", 120),
        *(
            apply_random_edits(generate_text("star", 120), rng.randint(3, 4), rng)
            for _ in range(150)
        ),
        *(
            apply_random_edits(generate_text("no centre", 70), 2, rng)
            for _ in range(120)
        ),
        *(
            f"{generate_text('passage', 60)} {generate_text(n, rng.randint(2, 40))}"
            for n in range(150)
        ),
        *(
            " ".join(generate_text("chain", 700).split()[i : i + 104])
            for i in range(0, 560, 14)
        ),
    ]
    rng.shuffle(texts)
    return texts


def make_documents_df(spark, texts):
    return table(
        spark, "documents", [doc(doc_id, text) for doc_id, text in enumerate(texts)]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "corpus_dir", "no_corpus_dir"])
def test_components_match_sql_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(run_near_duplicates(spark, data_dir), data_dir, NEAR_DUPLICATES)


def test_handles_dense_clusters_chains_and_threshold_boundary(spark):
    boundary_texts = [
        " ".join(f"{name}{n}" for n in range(size + 4))
        for name, size in zip("aabb", (100, 75, 100, 74))
    ]
    texts = boundary_texts + make_near_duplicate_clusters()
    components = {
        row.doc_id: row.component_id
        for row in find_near_duplicates(make_documents_df(spark, texts)).collect()
    }
    assert [components[doc_id] for doc_id in range(4)] == [0, 0, 2, 3]
    assert components == reference_components(texts)


def test_exact_search_in_many_small_blocks(spark):
    texts = make_near_duplicate_clusters()
    empty_components_df = spark.range(0).selectExpr("id AS node", "id AS component")
    docs = make_documents_df(spark, texts).select("doc_id", "text")
    result = merge_linked_components(
        docs, empty_components_df, SimilarityConfig(), block_weight=5000
    )
    assert dict(result.collect()) == {
        node: label
        for node, label in reference_components(texts).items()
        if node != label
    }


def test_signature_collision_rate_matches_jaccard_similarity():
    texts = [
        " ".join(f"{pair}-{n}" for n in range(size + 4)).encode()
        for pair in range(300)
        for size in (100, 75)
    ]
    forest = LshForestConfig()
    signatures = (
        SimilarityConfig()
        .sets(texts)
        .signatures(forest.n_trees * forest.min_depth, seed=0)
    )
    matches = signatures[0::2] == signatures[1::2]
    n_shared_buckets = matches.reshape(300, forest.n_trees, -1).all(axis=2).sum(axis=1)
    assert (
        matches.mean() == pytest.approx(0.75, abs=0.01) and n_shared_buckets.min() > 0
    )
    assert n_shared_buckets.var() == pytest.approx(
        forest.n_trees * 0.75**5 * (1 - 0.75**5), rel=0.25
    )


def test_prefix_depth_adapts_to_bucket_size():
    keys = ["aaa", "bab", "bbb", "bcb", "caa", "cab", "cac", "cba", "cbb", "daa", "eaa"]
    entries = pa.record_batch(
        {
            "key": [f"t{key}".encode("utf-16-le") for key in keys],
            "doc_id": range(len(keys)),
        }
    )
    rows = (
        LshForestConfig(min_depth=1, max_depth=3, leaf_size=3)
        .neighbours(entries)
        .to_pylist()
    )
    neighbours = {
        keys[row["doc_id"]]: {
            keys[n["neighbour"]]: n["depth"] for n in row["neighbours"]
        }
        for row in rows
    }
    assert neighbours["bab"] == {"bbb": 1, "bcb": 1} and "daa" not in neighbours
    assert neighbours["caa"] == {"cab": 2, "cac": 2} and neighbours["cba"] == {
        "cac": 1,
        "cbb": 2,
    }
    assert [keys[row["doc_id"]][0] for row in rows if row["crowded"]] == list("accccce")


def test_deduplication_keeps_one_unchanged_row_per_component(unruly_docs):
    deduplicated = Counter(drop_near_duplicates(unruly_docs).collect())
    dropped = Counter(unruly_docs.collect()) - deduplicated
    assert deduplicated <= Counter(unruly_docs.collect())
    assert sorted(row.doc_id for row in dropped.elements()) == [12, 13, 50, 50, 51]
