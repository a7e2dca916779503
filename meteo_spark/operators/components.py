"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, long paths shrink by half or more in each iteration, and no component has to fit in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from meteo_spark.operators.joins import null_safe_join
from meteo_spark.storage import materialize


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect every edge to the minimum node in the neighbourhood of its smaller endpoint."""
    min_parents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = null_safe_join(edges, min_parents, ["parent"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its other parents to its minimum parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = null_safe_join(edges, _min_parents(edges), ["node"])
    return joined.select(child.alias("node"), col("least").alias("parent"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(True), "parent", lit(False)).alias(
            "node", "has_parent"
        )
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("has_parent") & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges between ``a`` and ``b``.

    A component is identified by its minimum node, which gets no row of its own.
    """
    parent_edges = edges.filter(col("a") != col("b"))
    parent_edges = materialize(
        parent_edges.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("parent")
        )
    )
    while not _has_converged(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)).distinct())
    return parent_edges.withColumnRenamed("parent", "component")
