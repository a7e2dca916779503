"""Leading eigenvectors of the Gram matrix of many series, computed without forming that matrix.

With the series as the columns of a matrix A, subspace iteration applies A and then its transpose to a few
vectors until the Ritz vectors converge. Each iteration is linear in the number of values, and the vectors stay
distributed; only their inner products are collected to the driver, a few thousand numbers at any input size.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    first,
    lit,
    pandas_udf,
    posexplode,
    try_divide,
    xxhash64,
)

from meteo_spark.operators.joins import broadcast_if_small, null_safe_join
from meteo_spark.storage import materialize

log = logging.getLogger(__name__)

_OVERSAMPLING_VECTORS = 29
_RESIDUAL_TOLERANCE = 1e-6


def _multiply_by_matrix(column: str, weights: np.ndarray) -> Column:
    """Multiply each row vector in an array column by a small matrix."""

    def multiply(rows: pd.Series) -> pd.Series:
        return pd.Series(list(np.vstack(rows) @ weights))

    return pandas_udf(multiply, "array<double>")(column)


def _apply_shifted_matrix(
    values: DataFrame, vectors: DataFrame, n_vectors: int, shift: float
) -> DataFrame:
    """Return, for each series, its row ``x`` of the vectors X and its row ``y`` of ``(A.T @ A + shift * I) @ X``."""
    joined = null_safe_join(values, broadcast_if_small(vectors), ["series"])
    ax_entries = (
        F.sum(col("value") * col("x")[i]).over(Window.partitionBy("position"))
        for i in range(n_vectors)
    )
    y_entries = (
        F.sum(col("value") * col("ax")[i]) + shift * first(col("x")[i])
        for i in range(n_vectors)
    )
    x_entries = (first(col("x")[i]) for i in range(n_vectors))
    by_series = joined.withColumn("ax", array(*ax_entries)).groupBy("series")
    return materialize(
        by_series.agg(array(*x_entries).alias("x"), array(*y_entries).alias("y"))
    )


def _gram_matrix(vector_pairs: DataFrame, size: int) -> np.ndarray:
    """Compute the Gram matrix of the columns of ``x``, the columns of ``y`` and a final column of ones."""

    def sum_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for matrix in (np.vstack(batch["row"]) for batch in batches):
            yield pd.DataFrame(
                {"cell": range(size * size), "product": (matrix.T @ matrix).ravel()}
            )

    augmented = vector_pairs.select(concat("x", "y", array(lit(1.0))).alias("row"))
    sums = (
        augmented.mapInPandas(sum_products, "cell int, product double")
        .groupBy("cell")
        .sum("product")
        .collect()
    )
    return np.array(sorted(sums))[:, 1].reshape(size, size)


def leading_eigenvectors(
    values: DataFrame, k: int, max_iterations: int = 200
) -> DataFrame:
    """Compute the top ``k`` unit eigenvectors by eigenvalue, given one ``value`` per ``series`` and ``position``.

    The result has, for each 1-based ``vector_no`` and each ``series``, the eigenvalue's ``share`` of the trace
    and the vector's ``entry``; a vector's entries have a non-negative sum. If dozens of eigenvalues are too close
    to separate within ``max_iterations``, a warning is logged and the best approximations are returned.
    """
    squared_norms = materialize(
        values.groupBy("series").agg(F.sum(col("value") ** 2).alias("square"))
    )
    n_series, trace = squared_norms.agg(count("*"), F.sum("square")).first()
    k, n_vectors = min(k, n_series), min(k + _OVERSAMPLING_VECTORS, n_series)
    if k == 0:
        return values.sparkSession.createDataFrame(
            [], "vector_no int, series string, share double, entry double"
        )

    # Shifting the matrix by a small fraction of its trace keeps the vectors linearly independent at any rank.
    shift = trace / n_series * 1e-3 or 1.0
    initial_x = array(*(xxhash64("series", lit(i)) / 2.0**63 for i in range(n_vectors)))
    vectors = squared_norms.select("series", initial_x.alias("x"))
    x = slice(n_vectors)
    y = slice(n_vectors, 2 * n_vectors)
    for _ in range(max_iterations):
        vector_pairs = _apply_shifted_matrix(values, vectors, n_vectors, shift)
        gram = _gram_matrix(vector_pairs, 2 * n_vectors + 1)
        inv_cholesky = np.linalg.inv(np.linalg.cholesky(gram[x, x])).T
        eigenvalues_asc, rotation = np.linalg.eigh(
            inv_cholesky.T @ gram[x, y] @ inv_cholesky
        )
        eigenvalues = eigenvalues_asc[::-1]
        ritz_weights = (inv_cholesky @ rotation)[:, ::-1]
        squared_residuals = (
            np.diag(ritz_weights.T @ gram[y, y] @ ritz_weights) - eigenvalues**2
        )
        if squared_residuals[:k].max() < (_RESIDUAL_TOLERANCE * eigenvalues[0]) ** 2:
            break
        vectors = vector_pairs.select(
            "series", _multiply_by_matrix("y", ritz_weights / eigenvalues).alias("x")
        )
    else:
        log.warning(
            "the eigenvectors were still moving after %d passes", max_iterations
        )

    ritz_weights = ritz_weights[:, :k] * np.where(
        gram[-1, x] @ ritz_weights[:, :k] < 0, -1, 1
    )
    share = try_divide(
        lit((eigenvalues[:k] - shift).clip(0).tolist())[col("index")], lit(trace)
    )
    entries = vector_pairs.select(
        "series",
        posexplode(_multiply_by_matrix("x", ritz_weights)).alias("index", "entry"),
    )
    return entries.select(
        (col("index") + 1).alias("vector_no"), "series", share.alias("share"), "entry"
    )
