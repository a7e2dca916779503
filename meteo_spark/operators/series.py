"""Operators for ordered time series. Long series are split into time blocks that are processed in parallel."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lag,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from meteo_spark.functions.columns import ColumnOrName, as_column
from meteo_spark.storage import materialize

# Number of positions (day, hour or minute indexes) of one series that a task processes together.
POSITIONS_PER_BLOCK = 2048


def block_id(position: ColumnOrName, block_size: int = POSITIONS_PER_BLOCK) -> Column:
    """Return the block ID for a day, hour or minute index."""
    return floor(as_column(position) / block_size)


def with_balanced_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``block`` column for :func:`with_preceding_max` when the row count per time period is unbounded.

    Range partitioning samples the boundaries from the data, so blocks are similar in size even with skew toward
    one series or timestamp. The result is materialized because recomputing it would change the boundaries.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "block", spark_partition_id()
        )
    )


def with_preceding_max(
    df: DataFrame,
    name: str,
    value: ColumnOrName,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows of the same series, or null if there is none.

    If ``value`` increases with ``order_by``, or is a struct whose first field does, this is the previous
    non-null value, with unbounded lookback.

    ``block`` must be non-decreasing in ``order_by``. Rows are sorted only within their block. The maximum
    of all preceding blocks is passed in as one carry-over row, computed from the per-block maxima.
    """
    window = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocked_df = df.withColumns(
        {"_block": block, "_value": as_column(value), "_own": lit(True)}
    )
    carryover_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.max("_value").alias("_value"))
        .withColumn(
            "_value", F.max("_value").over(window.partitionBy(*keys).orderBy("_block"))
        )
        .withColumn("_own", lit(False))
    )
    return (
        blocked_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumn(
            name,
            F.max("_value").over(
                window.partitionBy(*keys, "_block").orderBy("_own", *order_by)
            ),
        )
        .filter("_own")
        .drop("_block", "_value", "_own")
    )


def _with_blocked_windows(
    df: DataFrame,
    build_cols: Callable[[WindowSpec], dict[str, Column]],
    keys: Sequence[str],
    position: str,
    reach: int,
) -> DataFrame:
    """Add window columns with a lookback of at most ``reach``, replicating each block's tail into the next block."""
    block_size = max(POSITIONS_PER_BLOCK, reach)
    source_block = block_id(position, block_size)
    last_block = block_id(col(position) + reach, block_size)
    return (
        df.withColumn("_block", explode(sequence(source_block, last_block)))
        .withColumns(build_cols(Window.partitionBy(*keys, "_block").orderBy(position)))
        .filter(col("_block") == source_block)
        .drop("_block")
    )


def with_rolling_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, Column],
    keys: Sequence[str],
    position: str,
    reach: int,
    include_current: bool = True,
) -> DataFrame:
    """Add rolling aggregates per series with a lookback of ``reach`` positions.

    ``position`` names an integer column, such as an hour index.
    """

    def build_rolling_cols(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(-reach, 0 if include_current else -1)
        return {name: aggregate.over(frame) for name, aggregate in aggregates.items()}

    return _with_blocked_windows(df, build_rolling_cols, keys, position, reach)


def with_previous_value(
    df: DataFrame, value: Column, keys: Sequence[str], position: str
) -> DataFrame:
    """Add the ``value`` at ``position - 1`` as ``previous``, dropping rows where it is missing or null.

    Expects at most one row per position in each series.
    """

    def build_lag_cols(window: WindowSpec) -> dict[str, Column]:
        is_consecutive = lag(position).over(window) == col(position) - 1
        return {"previous": when(is_consecutive, lag(value).over(window))}

    return _with_blocked_windows(df, build_lag_cols, keys, position, 1).filter(
        col("previous").isNotNull()
    )


def as_spans(df: DataFrame, position: ColumnOrName) -> DataFrame:
    """Convert each row to a span for :func:`merge_spans`, with ``first`` and ``last`` set to its position."""
    return df.withColumns({"first": as_column(position), "last": as_column(position)})


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_step: int, *aggregates: Column
) -> DataFrame:
    """Merge the spans of each series that overlap or are at most ``max_step`` positions apart.

    Spans are intervals from ``first`` to ``last``. The result has ``keys``, both bounds and the aggregates. Each
    series is sorted in one task, so pre-aggregate it to a few rows per day or partition it further with ``keys``.
    """
    window = Window.partitionBy(*keys).orderBy("first", "last")
    prev_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "_opens",
            when(
                prev_end.isNull() | (col("first") - prev_end > max_step), col("first")
            ),
        )
        .withColumn("_span", F.max("_opens").over(window))
        .groupBy(*keys, col("_span").alias("first"))
        .agg(F.max("last").alias("last"), *aggregates)
    )
