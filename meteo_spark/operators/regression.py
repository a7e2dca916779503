"""Ordinary least squares for any number of groups, in a single aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    sqrt,
    when,
)

# Residual variance below this fraction of a variable's total variance is treated as rounding error.
_DEPENDENCE_TOLERANCE = 1e-11


def _covariance_column_name(row: int, column: int) -> str:
    return f"_cov_{min(row, column)}_{max(row, column)}"


def _has_residual_variance(index: int) -> Column:
    exceeds_tolerance = col(
        _covariance_column_name(index, index)
    ) > _DEPENDENCE_TOLERANCE * col(f"_variance_{index}")
    return coalesce(exceeds_tolerance, lit(False))


def _sweep(n_variables: int, pivot: int, is_independent: Column) -> dict[str, Column]:
    """Apply the sweep operator to the covariance matrix, regressing all other variables on the pivot."""
    inverse = when(
        is_independent, 1 / col(_covariance_column_name(pivot, pivot))
    ).otherwise(0.0)
    other_indices = [index for index in range(n_variables) if index != pivot]
    swept = {
        _covariance_column_name(index, pivot): col(
            _covariance_column_name(index, pivot)
        )
        * inverse
        for index in other_indices
    }
    for row, column in combinations_with_replacement(other_indices, 2):
        explained = (
            col(_covariance_column_name(row, pivot))
            * col(_covariance_column_name(column, pivot))
            * inverse
        )
        swept[_covariance_column_name(row, column)] = (
            col(_covariance_column_name(row, column)) - explained
        )
    return swept


def least_squares(
    df: DataFrame, target: str, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Regress ``target`` on a few ``features`` and an intercept in each group. Values must not be null.

    Returns ``n_rows``, ``intercept``, ``coefficients`` (in the order of ``features``), ``rmse`` and
    ``is_unique``. A feature that is constant or collinear with the others gets a coefficient of 0, in
    which case the solution is not unique.

    Only means and covariances are shuffled; the normal equations are solved in column expressions.
    """
    variables = [*features, target]
    n_variables = len(variables)
    target_idx = len(features)
    fits = df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        *(avg(name).alias(f"_mean_{index}") for index, name in enumerate(variables)),
        *(
            when(F.max(name) > F.min(name), covar_pop(name, name)).alias(
                f"_variance_{index}"
            )
            for index, name in enumerate(variables)
        ),
        *(
            covar_pop(variables[row], variables[column]).alias(
                _covariance_column_name(row, column)
            )
            for row, column in combinations_with_replacement(range(n_variables), 2)
        ),
    )
    fits = fits.withColumn("is_unique", lit(True))
    for pivot in range(target_idx):
        is_independent = _has_residual_variance(pivot)
        fits = fits.withColumns(
            {
                **_sweep(n_variables, pivot, is_independent),
                "is_unique": col("is_unique") & is_independent,
            }
        )

    coefficients = [
        col(_covariance_column_name(index, target_idx)) for index in range(target_idx)
    ]
    explained_mean = sum(
        coefficient * col(f"_mean_{index}")
        for index, coefficient in enumerate(coefficients)
    )
    return fits.select(
        *by,
        "n_rows",
        (col(f"_mean_{target_idx}") - explained_mean).alias("intercept"),
        array(*coefficients).alias("coefficients"),
        when(
            _has_residual_variance(target_idx),
            sqrt(_covariance_column_name(target_idx, target_idx)),
        )
        .otherwise(0.0)
        .alias("rmse"),
        "is_unique",
    )
