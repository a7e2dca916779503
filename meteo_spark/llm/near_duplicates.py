"""Cluster near-duplicate documents and keep one document per cluster.

A single pass computes a MinHash sketch of every text. Documents with identical shingle sets are represented
by their minimum id, so exact duplicates add no further cost. An LSH forest generates a few candidates per
representative, each candidate pair is verified on the full shingle sets, and the resulting edges form connected
components. If a crowded LSH bucket still spans several components, :mod:`~meteo_spark.llm.crowds` finds the
edges between them exactly. An edge is therefore missed only if its two documents share no bucket in any tree.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    max_by,
    struct,
    xxhash64,
)

from meteo_spark.llm.batches import Chunk, make_text_udf
from meteo_spark.llm.crowds import merge_linked_components
from meteo_spark.llm.links import (
    find_connected_components,
    verify_candidate_pairs,
    with_component,
)
from meteo_spark.llm.lsh_forest import LshForestConfig
from meteo_spark.llm.shingles import SimilarityConfig
from meteo_spark.llm.tables import read_table
from meteo_spark.operators.joins import broadcast_if_small, null_safe_join
from meteo_spark.storage import intermediate_results, materialize


def _compute_sketches(
    docs: DataFrame, similarity: SimilarityConfig, forest: LshForestConfig
) -> DataFrame:
    def sketch_chunk(texts: Chunk) -> dict:
        shingle_sets = similarity.sets(texts)
        return {
            "n_shingles": shingle_sets.sizes,
            "digest": [row.tobytes() for row in shingle_sets.digests()],
            "signature": [
                row.tobytes()
                for row in shingle_sets.signatures(forest.signature_length, forest.seed)
            ],
        }

    sketch_col = make_text_udf(
        sketch_chunk, "n_shingles bigint, digest binary, signature binary"
    )("text")
    return materialize(
        docs.select("doc_id", sketch_col.alias("sketch")).select("doc_id", "sketch.*")
    )


def split_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return sketches deduplicated by ``digest``, and edges from each duplicate ``a`` to the kept minimum id ``b``."""
    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("b"), count("*").alias("n_rows")
    )
    duplicate_digests = broadcast_if_small(
        digest_groups.filter("n_rows > 1").drop("n_rows")
    )
    duplicates = null_safe_join(sketches, duplicate_digests, ["digest"])
    representatives = materialize(duplicates.filter("doc_id = b").drop("b").distinct())
    edges = materialize(
        duplicates.filter("doc_id > b").select(col("doc_id").alias("a"), "b")
    )
    return (
        null_safe_join(
            sketches, duplicate_digests, ["digest"], "left_anti"
        ).unionByName(representatives),
        edges,
    )


def _find_unresolved_ids(
    crowded_sketches: DataFrame, components: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Return the ids of ``crowded`` documents that share an LSH bucket with a crowded document in another component."""
    bucket_key = forest.keys(forest.min_depth).alias("key")
    entries = with_component(crowded_sketches, components).select(
        "doc_id", "component", bucket_key
    )
    buckets = entries.groupBy("key").agg(
        (F.min("component") < F.max("component")).alias("divided")
    )
    return (
        null_safe_join(entries, buckets.filter("divided"), ["key"])
        .select("doc_id")
        .distinct()
    )


def _find_duplicate_components(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    forest: LshForestConfig,
) -> DataFrame:
    representatives, exact_duplicate_edges = split_exact_duplicates(sketches)
    candidates = materialize(forest.candidates(representatives))
    texts = materialize(
        docs.join(
            broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
        ).distinct()
    )

    directed_pairs = candidates.select("doc_id", explode("partners").alias("partner"))
    pairs = directed_pairs.select(
        least("doc_id", "partner").alias("a"), greatest("doc_id", "partner").alias("b")
    )
    components = find_connected_components(
        exact_duplicate_edges,
        verify_candidate_pairs(pairs.distinct(), texts, similarity),
    )

    crowded_sketches = representatives.join(
        candidates.filter("crowded"), "doc_id", "left_semi"
    )
    unresolved_ids = broadcast_if_small(
        _find_unresolved_ids(crowded_sketches, components, forest)
    )
    if unresolved_ids.isEmpty():
        return components
    return merge_linked_components(
        texts.join(unresolved_ids, "doc_id", "left_semi"), components, similarity
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    A document without words is a singleton component. A row with a null id has no edges and a null
    component. Rows that share an id are treated as one document with the edges of all their texts.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    with intermediate_results(docs.sparkSession) as persist_result:
        sketches = _compute_sketches(docs, similarity, forest)
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        components = _find_duplicate_components(
            docs, valid_sketches, similarity, forest
        )
        assignments = with_component(
            sketches.select("doc_id", "n_shingles"), components
        )
        return persist_result(
            assignments.withColumnRenamed("component", "component_id")
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row for each component's minimum id and all rows with a null id."""
    id_counts = (
        find_near_duplicates(docs, similarity, forest)
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicate_ids = id_counts.filter("doc_id > component_id OR count > 1").selectExpr(
        "doc_id", "doc_id = component_id AS stays"
    )
    flagged = docs.select("doc_id", struct("*").alias("row")).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left"
    )
    deduplicated = (
        flagged.filter("stays")
        .groupBy("doc_id")
        .agg(max_by("row", xxhash64("row.text")).alias("row"))
    )
    return (
        flagged.filter("stays IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 0.75 Jaccard similarity on five-word shingles, and flag one per cluster as ``kept``."""
    assignments = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return assignments.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
