"""Helpers for joining a large table to DataFrames derived from it."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from meteo_spark.storage import materialize

BROADCAST_LIMIT_SETTING = "spark.meteo.broadcast.maxBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def _estimate_field_bytes(field: StructField) -> Column:
    column = col(f"`{field.name}`")
    if isinstance(field.dataType, StringType | BinaryType):
        return 16 + coalesce(octet_length(column), lit(0))
    if isinstance(field.dataType, ArrayType):
        return 24 + 8 * coalesce(array_size(column), lit(0))
    return lit(8)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it only if its estimated size is within the limit.

    Spark can't predict the output size of a filter or an aggregation, and would shuffle the large side
    of the join before finding out. Above the limit a sort-merge join is used, whose skewed keys are
    split by adaptive query execution. Columns may be scalars or numeric arrays.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    metrics = Observation()
    row_bytes = sum(
        map(_estimate_field_bytes, df.schema.fields), lit(16).cast("bigint")
    )
    materialized = materialize(df.observe(metrics, F.sum(row_bytes).alias("bytes")))
    return (
        broadcast(materialized)
        if (metrics.get["bytes"] or 0) <= max_bytes
        else materialized.hint("merge")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal like ``groupBy`` does. The left side's key columns are kept.

    Also use this for join keys that may be skewed. Spark won't split a skewed partition if an operator before
    or after the join reuses its shuffle, and no operator reuses the shuffle of a null-safe join.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add each group's named aggregates to every row of that group.

    This is equivalent to a window over the whole group, but no group has to fit in one task.
    """
    return null_safe_join(
        df, broadcast_if_small(df.groupBy(*keys).agg(*aggregates)), keys
    )


def full_outer_join_all(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Compute the null-safe full outer join of tables with one row per key, in a single shuffle."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )
