"""Exact similarity search for links that an LSH forest's neighbour search may miss in dense regions.

A dense region is a large cluster of near-duplicates, or many documents sharing one long passage. Only
links between different connected components still matter. Three steps find them with no false negatives:

1. Prefix and positional filters (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
   2008) prune documents with too much unique content. This removes those that merely share a passage.
2. Each remaining document is compared with its most central candidate. This clusters near-duplicates.
3. Unresolved documents are compared block by block using matrix products, emitting star edges instead of
   all pairs. Only this step can take quadratic time, when many texts all fall just below the threshold.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from meteo_spark.llm.batches import Chunk, to_list_array, make_text_udf
from meteo_spark.llm.links import (
    to_star_edges,
    find_connected_components,
    verify_candidate_pairs,
    with_component,
)
from meteo_spark.llm.shingles import SimilarityConfig
from meteo_spark.operators.joins import null_safe_join
from meteo_spark.storage import materialize

# Target average weight per block. A document's weight is its shingle count plus a fixed overhead, which
# caps a block at about a thousand documents however short they are.
BLOCK_WEIGHT = 256_000
_DOCUMENT_WEIGHT = 256


def _spans_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("contested")


def _get_prefix_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the shingles that could be the rarest one a document shares with a match in another component."""

    def extract_shingles(texts: Chunk) -> dict:
        sets = similarity.sets(texts)
        return {
            "size": sets.sizes,
            "shingles": to_list_array(sets.hashes.view(np.int64), sets.sizes),
        }

    shingle_set = make_text_udf(
        extract_shingles, "size bigint, shingles array<bigint>"
    )("text").alias("set")
    sets = materialize(
        docs.select("doc_id", F.hash("text").alias("variant"), "component", shingle_set)
    )
    shingles = sets.select(
        "doc_id",
        "variant",
        "component",
        "set.size",
        explode("set.shingles").alias("shingle"),
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("frequency"), _spans_multiple_components()
    )
    shared_df = null_safe_join(
        shingles, materialize(shingle_stats.filter("contested")), ["shingle"]
    )

    # If a shingle is the rarest one two sets share, their overlap is limited to it and more frequent shingles.
    # ``reach`` is the largest size the other set can have for that overlap to meet the similarity threshold.
    doc_window = Window.partitionBy("doc_id", "variant")
    max_overlap = (
        row_number()
        .over(doc_window.orderBy(desc("frequency"), "shingle"))
        .cast("bigint")
    )
    max_size = floor(
        max_overlap * (100 + similarity.percent) / similarity.percent
    ) - col("size")
    prefixes = shared_df.withColumn("reach", max_size).filter(
        100 * col("reach") >= similarity.percent * col("size")
    )
    centrality = (F.max("reach").over(doc_window) / col("size")).alias("centrality")
    prefixes = materialize(
        prefixes.select("shingle", "doc_id", "size", "reach", centrality)
    )

    size_bounds = prefixes.groupBy("shingle").agg(
        F.min("size").alias("smallest"), F.max("reach").alias("farthest")
    )
    candidates = null_safe_join(prefixes, size_bounds, ["shingle"]).filter(
        "smallest <= reach AND size <= farthest"
    )
    return materialize(candidates.select("shingle", "doc_id", "centrality"))


def _find_candidate_pairs(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    """For each shingle that still spans components, pair its documents ``a`` with its most central one ``b``."""
    centre = F.max(struct("centrality", col("doc_id").alias("b"))).alias("centre")
    shingles = (
        with_component(prefixes, components)
        .groupBy("shingle")
        .agg(centre, _spans_multiple_components())
    )
    candidates = null_safe_join(prefixes, shingles.filter("contested"), ["shingle"])
    return materialize(
        candidates.select(
            col("doc_id").alias("a"), "centre.b", "centre.centrality"
        ).distinct()
    )


def _assign_tiles(docs: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition each group into blocks and replicate each document to its block's ``(low, high)`` tiles.

    A tile is a pair of blocks to compare. The group's largest component fills the last ``n_closed`` blocks,
    which need no comparison with each other, only with the first ``n_open`` blocks.
    """
    weights = docs.groupBy("group", "component").agg(
        F.sum(col("size") + _DOCUMENT_WEIGHT).alias("weight")
    )
    layouts = weights.groupBy("group").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("n_open"),
        ceil(F.max("weight") / block_weight).alias("n_closed"),
    )
    doc_hash = xxhash64("doc_id")
    n_open = col("n_open")
    closed_block = n_open + pmod(doc_hash, "n_closed")
    block = when(col("component") == col("largest"), closed_block).otherwise(
        pmod(doc_hash, n_open)
    )
    assigned_docs = null_safe_join(
        docs, layouts.filter(n_open > 0), ["group"]
    ).withColumn("block", block)
    n_tiles = when(col("block") < n_open, n_open + col("n_closed")).otherwise(n_open)
    replicated_docs = assigned_docs.withColumn(
        "other", explode(sequence(lit(0), n_tiles - 1))
    )
    low = least("block", "other").alias("low")
    high = greatest("block", "other").alias("high")
    return replicated_docs.select("group", low, high, "block", "doc_id", "text")


def _compare_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compare_blocks(key: tuple, tile: pa.Table) -> pa.Table:
        low, high = (tile.filter(pc.equal(tile["block"], block)) for block in key[1:])
        left, right = (
            similarity.sets(side["text"].to_pylist()) for side in (low, high)
        )
        rows, columns = np.nonzero(
            similarity.is_reached(
                left.shared_by_all(right), left.sizes[:, None], right.sizes
            )
        )
        return pa.table(
            to_star_edges(
                low["doc_id"].to_numpy()[rows], high["doc_id"].to_numpy()[columns]
            )
        )

    grouped = tiles.withColumn("text", col("text").cast("binary")).groupBy(
        "group", "low", "high"
    )
    return materialize(grouped.applyInArrow(compare_blocks, "a bigint, b bigint"))


def merge_linked_components(
    docs: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Merge components linked by any near-duplicate pair in ``docs``, which needs ``doc_id`` and ``text``."""
    prefixes = _get_prefix_shingles(with_component(docs, components), similarity)
    candidate_pairs = _find_candidate_pairs(prefixes, components)
    if candidate_pairs.isEmpty():
        return components

    centre_pairs = candidate_pairs.groupBy("a").agg(
        F.max(struct("centrality", "b"))["b"].alias("b")
    )
    components = find_connected_components(
        components, verify_candidate_pairs(centre_pairs, docs, similarity)
    )
    candidate_pairs = _find_candidate_pairs(prefixes, components)
    if candidate_pairs.isEmpty():
        return components

    unresolved_docs = docs.join(
        candidate_pairs.select(col("a").alias("doc_id")), "doc_id", "left_semi"
    )
    groups = find_connected_components(candidate_pairs.select("a", "b"))
    grouped = with_component(unresolved_docs, groups).withColumnRenamed(
        "component", "group"
    )
    members = with_component(grouped, components).withColumn(
        "size", regexp_count("text", lit(r"\S+"))
    )
    return find_connected_components(
        components,
        _compare_tiles(_assign_tiles(materialize(members), block_weight), similarity),
    )
