"""Summary tables derived from the history: ``winter``, ``wind``, ``cloudy_season`` and ``wind_by_direction``.

All history rows are included, even duplicates, and rows with a null time are grouped under a null period.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, year

from meteo_spark.functions.calendar import calendar_date, day_key, winter_flag
from meteo_spark.functions.compass import compass_sector, sector_label
from meteo_spark.functions.units import count_above, hours_to_days
from meteo_spark.operators.joins import broadcast_if_small, null_safe_join
from meteo_spark.operators.totals import (
    Totals,
    daily_totals,
    mean_of,
    aggregate_per_day,
    sums_and_counts,
)
from meteo_spark.sources.csv_files import delivered_rows
from meteo_spark.sources.datasets import read_csv_lines, read_observations
from meteo_spark.sources.warehouse import Warehouse, build_partition_filter
from meteo_spark.storage import materialize

CLOUDY_THRESHOLD_PERCENT = 50

_WINTER_MEANS = {
    "avg_temperature": "temperature_2m_c",
    "avg_apparent_temperature": "apparent_temperature_c",
    "avg_snow_depth": "snow_depth_m",
    "avg_snowfall": "snowfall_cm",
}
_WIND_MEASURES = ("wind_gusts_10m_kmh", "wind_speed_100m_kmh", "wind_speed_10m_kmh")


def winter_summary(observations: DataFrame) -> DataFrame:
    """Compute mean temperature and snow per city and year, for winter (``winter`` = 1) and other months (0).

    Winter is January, February and December of the same calendar year.
    """
    return observations.groupBy(
        "city", year("time").alias("year"), winter_flag("time").alias("winter")
    ).agg(
        *(
            mean_of(observations, measure).alias(name)
            for name, measure in _WINTER_MEANS.items()
        )
    )


def _wind_totals() -> Totals:
    return {f"avg_{measure}": avg(measure) for measure in _WIND_MEASURES}


def wind_by_date(observations: DataFrame) -> DataFrame:
    """Compute mean gust and wind speeds per city and ``day`` (a date column)."""
    return aggregate_per_day(observations, **_wind_totals())


def daily_wind(observations: DataFrame) -> DataFrame:
    """Compute mean gust and wind speeds per city and ``day`` (a ``yyyy-MM-dd`` string, as in the ``wind`` table)."""
    return wind_by_date(observations).withColumn("day", day_key("day"))


def _cloud_totals(threshold: int) -> Totals:
    return {
        f"cloudier_than_{threshold}": count_above("cloud_cover_percent", threshold),
        "sum_precipitation_mm": F.sum("precipitation_mm"),
        "n_rows": count("*"),
    }


def cloudy_season(
    observations: DataFrame,
    threshold: int = CLOUDY_THRESHOLD_PERCENT,
    true_total: bool = False,
) -> DataFrame:
    """Compute cloudy days and precipitation per city and year, using the established report definitions.

    Both column names are misleading. ``cloudy_days`` is the number of rows with cloud cover above
    ``threshold``, divided by 24 and rounded up. ``total_precipitation_mm`` weights each day's total
    by that day's row count, so hourly data gives 24 times the actual amount; set ``true_total``
    to get the unweighted sum instead.
    """
    daily = aggregate_per_day(observations, **_cloud_totals(threshold)).toDF(
        "city", "day", "cloudy_rows", "day_total", "n_rows"
    )
    precipitation = col("day_total") if true_total else col("day_total") * col("n_rows")
    return daily.groupBy("city", year("day").alias("year")).agg(
        hours_to_days(F.sum("cloudy_rows")).alias("cloudy_days"),
        F.round(F.sum(precipitation), 2).alias("total_precipitation_mm"),
    )


def wind_by_direction(observations: DataFrame) -> DataFrame:
    """Compute the mean wind speed at 10 m per compass direction, across all cities."""
    return (
        observations.groupBy(compass_sector("wind_direction_10m").alias("sector"))
        .agg(avg("wind_speed_10m_kmh").alias("average_wind_speed"))
        .select(
            sector_label("sector").alias("wind_direction_cardinal"),
            "average_wind_speed",
        )
    )


def _stored_wind(observations: DataFrame) -> DataFrame:
    return daily_wind(observations).withColumn("year", year("day"))


class Summary(NamedTuple):
    """A summary table definition: its transformation, partition columns and incremental refresh grain."""

    derive: Callable[[DataFrame], DataFrame]
    partition_by: tuple[str, ...] = ()
    grain: tuple[str, ...] = ()


SUMMARIES = {
    "winter": Summary(winter_summary, partition_by=("year",), grain=("city", "year")),
    "wind": Summary(_stored_wind, partition_by=("year",), grain=("city", "day")),
    "cloudy_season": Summary(
        cloudy_season, partition_by=("year",), grain=("city", "year")
    ),
    "wind_by_direction": Summary(wind_by_direction),
}
REPORT_TABLES = ("winter", "wind", "cloudy_season")


def report_totals(observations: DataFrame) -> DataFrame:
    """Pre-aggregate daily totals that can replace the observations when rebuilding any of ``REPORT_TABLES``."""
    totals = {
        **sums_and_counts(*_WINTER_MEANS.values()),
        **_wind_totals(),
        **_cloud_totals(CLOUDY_THRESHOLD_PERCENT),
    }
    return daily_totals(observations, totals)


def rebuild_summary(
    warehouse: Warehouse, name: str, observations: DataFrame
) -> DataFrame:
    """Fully rebuild one of ``SUMMARIES``, and return the stored table."""
    summary = SUMMARIES[name]
    return warehouse.replace(name, summary.derive(observations), summary.partition_by)


def affected_days(delivered: DataFrame) -> DataFrame:
    """Return a delivery's distinct ``city``, ``day`` (a date) and ``year``, materialized and broadcast if small."""
    city_days = delivered.select("city", calendar_date("time").alias("day")).distinct()
    return broadcast_if_small(city_days.withColumn("year", year("day")))


def refresh_summary(
    warehouse: Warehouse, name: str, history: DataFrame, touched: DataFrame
) -> None:
    """Incrementally refresh the city-days or city-years of a summary that contain the :func:`affected_days`.

    ``history`` must already include the delivery and have a ``year`` column, like the ``data`` table; only
    its affected partitions are read. A table that is missing or has no refresh grain is fully rebuilt.
    """
    summary = SUMMARIES[name]
    if not (summary.grain and warehouse.exists(name)):
        rebuild_summary(warehouse, name, history)
        return
    affected = history.filter(build_partition_filter(touched, ["city", "year"]))
    if "day" in summary.grain:
        with_day = affected.withColumn("day", calendar_date("time"))
        affected = null_safe_join(
            with_day, touched.drop("year"), summary.grain, "left_semi"
        )
    warehouse.upsert(name, summary.derive(affected), summary.grain)


def _run_rebuild(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return rebuild_summary(
        Warehouse.scratch(spark), name, read_observations(spark, data_dir)
    )


def run_winter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``winter`` table: mean temperature and snow per city and year, for winter and other months."""
    return _run_rebuild(spark, data_dir, "winter")


def run_daily_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``wind`` table: mean gust and wind speeds per city and day."""
    return _run_rebuild(spark, data_dir, "wind").drop("year")


def run_cloudy_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``cloudy_season`` table: cloudy days and row-weighted precipitation per city and year."""
    return _run_rebuild(spark, data_dir, "cloudy_season")


def run_wind_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``wind_by_direction`` table: mean wind speed per compass direction."""
    return _run_rebuild(spark, data_dir, "wind_by_direction")


def run_switch_to_true_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the ``cloudy_season`` table with a version that uses unweighted yearly precipitation totals."""
    warehouse = Warehouse.scratch(spark)
    observations = read_observations(spark, data_dir)
    rebuild_summary(warehouse, "cloudy_season", observations)
    return warehouse.replace(
        "cloudy_season", cloudy_season(observations, true_total=True), ["year"]
    )


def run_refresh_daily_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``wind`` table, refresh it incrementally from the delivered files, and flag the refreshed days."""
    warehouse = Warehouse.scratch(spark)
    observations = read_observations(spark, data_dir)
    rebuild_summary(warehouse, "wind", observations)
    delivered = materialize(
        delivered_rows(read_csv_lines(spark, data_dir)).select(
            "city", "time", *_WIND_MEASURES
        )
    )
    history = (
        observations.select(*delivered.columns)
        .union(delivered)
        .withColumn("year", year("time"))
    )
    touched = affected_days(delivered)
    refresh_summary(warehouse, "wind", history, touched)
    refreshed_days = touched.select(
        "city", day_key("day").alias("day"), lit(True).alias("refreshed")
    )
    wind = warehouse.read("wind").drop("year")
    return null_safe_join(wind, refreshed_days, ["city", "day"], "left").fillna(
        {"refreshed": False}
    )
