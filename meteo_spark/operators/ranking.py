"""Ranking and top-k operators. Ranks are descending with nulls last; ties share a rank and leave a gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank

from meteo_spark.functions.columns import ColumnOrName
from meteo_spark.operators.joins import broadcast_if_small, null_safe_join
from meteo_spark.operators.rows import filter_not_null

# Floating-point results depend on the order of addition, so they are compared at these precisions.
MEAN_DECIMALS = 9
SUM_DECIMALS = 6


def with_rank(
    df: DataFrame,
    rank_col: str,
    value_col: str,
    by: Sequence[str] = (),
    decimals: int | None = None,
) -> DataFrame:
    """Rank each group's rows by ``value_col``, rounded to ``decimals`` places if given.

    Each group is sorted in a single task, so use this on aggregated data, such as one row per city or per day.
    """
    sort_key = col(value_col) if decimals is None else F.round(value_col, decimals)
    return df.withColumn(
        rank_col,
        rank().over(Window.partitionBy(*by).orderBy(sort_key.desc_nulls_last())),
    )


def top_k(
    df: DataFrame,
    rank_col: str,
    value_col: str,
    k: int,
    by: Sequence[str] = (),
    decimals: int | None = None,
) -> DataFrame:
    """Return the rows of rank ``k`` or better, with their rank. Each task keeps only its top ``k`` before shuffling."""
    return with_rank(df, rank_col, value_col, by, decimals).filter(col(rank_col) <= k)


def top_k_by_threshold(
    df: DataFrame, value_col: str, k: int, by: Sequence[str]
) -> DataFrame:
    """Return the rows of rank ``k`` or better, for groups of any size and with any number of ties.

    Each group's ``k``-th highest value is computed from counts of its distinct values, and the rows
    are then filtered within their existing partitions. A group with fewer than ``k`` non-null values
    keeps all of its rows, since its nulls tie within the top ``k``.
    """
    value_counts = filter_not_null(df, value_col).groupBy(*by, value_col).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*by).orderBy(desc(value_col))
    )
    cutoffs = (
        top_k(value_counts, "_rank", value_col, k, by)
        .withColumn("_places_taken", cumulative_count)
        .filter(col("_places_taken") >= k)
        .groupBy(*by)
        .agg(F.max(value_col).alias("_cutoff"))
    )
    with_cutoff = null_safe_join(df, broadcast_if_small(cutoffs), by, "left")
    return with_cutoff.filter(
        col("_cutoff").isNull() | (col(value_col) >= col("_cutoff"))
    ).drop("_cutoff")


def top_n(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows in the given order. Each task keeps only its local top ``n``."""
    return df.orderBy(*order_by).limit(n)
