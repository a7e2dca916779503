"""Verify candidate document pairs and compute connected components from the resulting edges.

Pairs and edges have the id columns ``a`` and ``b``. Component tables map each ``node`` to its ``component``,
identified by its minimum id. The document with that minimum id has no row of its own.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from meteo_spark.llm.batches import Chunk, make_text_udf
from meteo_spark.llm.shingles import SimilarityConfig
from meteo_spark.operators.components import connected_components
from meteo_spark.operators.joins import null_safe_join
from meteo_spark.storage import materialize

_EDGES_PER_TASK = 1_000_000


def verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold.

    ``texts`` has the columns ``doc_id`` and ``text``. Texts are shuffled instead of shingle sets because
    they are half the size.
    """

    def check_similarity(left: Chunk, right: Chunk) -> dict:
        left_sets = similarity.sets(left)
        right_sets = similarity.sets(right)
        return {
            "linked": similarity.is_reached(
                left_sets.shared_by_pairs(right_sets), left_sets.sizes, right_sets.sizes
            )
        }

    for id_col in ("a", "b"):
        pairs = null_safe_join(pairs, texts.toDF(id_col, f"text_{id_col}"), [id_col])
    is_similar = make_text_udf(check_similarity, "linked boolean")("text_a", "text_b")[
        "linked"
    ]
    return materialize(pairs.filter(is_similar).select("a", "b"))


def to_star_edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Rewrite each connected component as a star, with an edge to its minimum id from every other id."""
    ids, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(ids))
    return pa.record_batch({"a": ids[is_non_root], "b": ids[parent[is_non_root]]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append([column.to_numpy() for column in batch.columns])
        n_edges += len(batch)
        if n_edges >= _EDGES_PER_TASK:
            yield to_star_edges(*np.hstack(buffer))
            buffer, n_edges = [], 0
    if buffer:
        yield to_star_edges(*np.hstack(buffer))


def find_connected_components(*materialized_edges: DataFrame) -> DataFrame:
    """Compute connected components over the union of the given edges.

    Each task first contracts its roughly one million edges into stars to reduce the number of iterations.
    """
    edges = reduce(DataFrame.union, materialized_edges)
    n_partitions = max(math.ceil(edges.count() / _EDGES_PER_TASK), 1)
    return connected_components(
        edges.coalesce(n_partitions).mapInArrow(_contract_edges, "a bigint, b bigint")
    )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``doc_id``, defaulting to the id itself."""
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))
