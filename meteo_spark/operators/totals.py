"""Daily pre-aggregation, so that several summaries or analyses can share one scan of the observations.

Jobs that use these functions accept either raw observations or :func:`daily_totals` with the required aggregates.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from meteo_spark.functions.calendar import calendar_date
from meteo_spark.functions.columns import ColumnOrName, as_column
from meteo_spark.storage import materialize

Totals = Mapping[str, Column]


def _daily_column_name(name: str) -> str:
    return f"_daily_{name}"


def aggregate_per_day(
    rows: DataFrame, *aggregates: Column, **totals: Column
) -> DataFrame:
    """Aggregate by ``city`` and ``day``. Rows with a null time are grouped under a null day.

    If ``rows`` comes from :func:`daily_totals`, the precomputed keyword aggregates are selected without regrouping.
    """
    day = calendar_date("time").alias("day")
    if not aggregates and any(
        _daily_column_name(name) in rows.columns for name in totals
    ):
        return rows.select(
            "city", day, *(col(_daily_column_name(name)).alias(name) for name in totals)
        )
    return rows.groupBy("city", day).agg(
        *aggregates, *(total.alias(name) for name, total in totals.items())
    )


def daily_totals(observations: DataFrame, totals: Totals) -> DataFrame:
    """Materialize the named aggregates per ``city`` and day, with ``time`` set to the start of the day."""
    day_start = col("day").cast("timestamp_ntz").alias("time")
    df = aggregate_per_day(observations, **totals)
    return materialize(
        df.select(
            "city",
            day_start,
            *(col(name).alias(_daily_column_name(name)) for name in totals),
        )
    )


def total_or_value(rows: DataFrame, name: str, value: ColumnOrName) -> Column:
    """Return the column to aggregate: the daily total called ``name`` if present, otherwise the raw ``value``."""
    return (
        col(_daily_column_name(name))
        if _daily_column_name(name) in rows.columns
        else as_column(value)
    )


def sums_and_counts(*measures: str) -> Totals:
    """Return the sum and count aggregates required by :func:`sum_of` and :func:`mean_of`."""
    sums = {f"sum_{measure}": F.sum(measure) for measure in measures}
    return sums | {f"count_{measure}": count(measure) for measure in measures}


def sum_of(rows: DataFrame, measure: str) -> Column:
    """Return the sum of a measure, or null if it has no non-null values."""
    return F.sum(total_or_value(rows, f"sum_{measure}", measure))


def mean_of(rows: DataFrame, measure: str) -> Column:
    """Return the mean of a measure, weighting observations equally, or null if it has no non-null values."""
    sum_col = _daily_column_name(f"sum_{measure}")
    count_col = _daily_column_name(f"count_{measure}")
    return (
        try_divide(F.sum(sum_col), F.sum(count_col))
        if sum_col in rows.columns
        else avg(measure)
    )
