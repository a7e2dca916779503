"""Aggregation of observations to one row per city and calendar period.

This is the first step of most analyses. Partial aggregation runs before the shuffle, so a city's
output is bounded by the number of periods, however many input rows it has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, date_from_unix_date, floor

from meteo_spark.functions.calendar import HOURS_PER_DAY, hour_number
from meteo_spark.operators.rows import filter_not_null, with_year_and_month
from meteo_spark.operators.totals import aggregate_per_day


def aggregate_by_hour(observations: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by ``city`` and ``hour`` number, skipping null times."""
    return (
        filter_not_null(observations, "time")
        .groupBy("city", hour_number("time").alias("hour"))
        .agg(*aggregates)
    )


def aggregate_by_date(
    observations: DataFrame, *aggregates: Column, **totals: Column
) -> DataFrame:
    """Aggregate by ``city`` and ``obs_date``, skipping null times. See :func:`aggregate_per_day` for ``totals``."""
    return aggregate_per_day(
        filter_not_null(observations, "time"), *aggregates, **totals
    ).withColumnRenamed("day", "obs_date")


def aggregate_by_month(observations: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by ``city``, ``year`` and ``month``, skipping null times."""
    return (
        with_year_and_month(filter_not_null(observations, "time"))
        .groupBy("city", "year", "month")
        .agg(*aggregates)
    )


def aggregate_by_year(observations: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by ``city`` and ``year``, skipping null times."""
    return (
        with_year_and_month(filter_not_null(observations, "time"))
        .groupBy("city", "year")
        .agg(*aggregates)
    )


def hourly_means(observations: DataFrame, measure: str) -> DataFrame:
    """Average a measure for each city and hour with a non-null value, keeping its column name.

    Sums of these means aren't inflated by duplicate rows or by a city that reports more often than hourly.
    """
    return aggregate_by_hour(
        filter_not_null(observations, measure), avg(measure).alias(measure)
    )


def aggregate_hours_by_date(hourly: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate the output of :func:`aggregate_by_hour` by ``city`` and ``obs_date``."""
    date = date_from_unix_date(floor(col("hour") / HOURS_PER_DAY).cast("int"))
    return hourly.groupBy("city", date.alias("obs_date")).agg(*aggregates)
