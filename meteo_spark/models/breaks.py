"""Detect and correct persistent level shifts in a city's temperatures, such as those from a station relocation.

Weather and climate affect neighbouring cities alike, so a city's difference from its neighbours is constant
apart from noise, and a shift in it is attributed to the station. Change points are found by binary segmentation
with a two-sample t statistic, as in the standard normal homogeneity test (Alexandersson, 1986).
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from meteo_spark.climate.temperature import daily_anomalies, warming_trend
from meteo_spark.operators.joins import full_outer_join_all
from meteo_spark.operators.proximity import neighbourhoods, with_neighbour_values
from meteo_spark.operators.rows import with_year_and_month
from meteo_spark.sources.datasets import read_cities, read_observations
from meteo_spark.storage import materialize

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MONTH_KEYS = ["city", "year", "month"]
_RESULT_SCHEMA = (
    "city string, year int, month int, avg_temperature double, neighbour_difference_c double, "
    "break_shift_c double, adjustment_c double"
)

# On pure noise, the maximum t statistic over many candidate splits rarely exceeds 4.
_SIGNIFICANT_T = 5.0


def _find_change_points(series: np.ndarray, min_months: int) -> list[int]:
    """Return the positions of statistically significant level shifts in a series."""
    size = len(series)
    candidates = np.arange(min_months, size - min_months + 1)
    if not len(candidates):
        return []
    centred = series - series.mean()
    explained_ss = (
        np.cumsum(centred)[candidates - 1] ** 2
        * size
        / (candidates * (size - candidates))
    )
    if explained_ss.max() * (size - 2) <= _SIGNIFICANT_T**2 * max(
        centred @ centred - explained_ss.max(), 1e-9
    ):
        return []
    split = int(candidates[explained_ss.argmax()])
    return [
        *_find_change_points(series[:split], min_months),
        split,
        *(split + offset for offset in _find_change_points(series[split:], min_months)),
    ]


def _steps(
    series: np.ndarray, min_months: int, min_shift_c: float
) -> tuple[list[int], np.ndarray]:
    """Return the positions and sizes of level shifts, pruning those below ``min_shift_c``, smallest first."""
    positions = _find_change_points(series, min_months)
    while positions:
        shifts = np.diff([segment.mean() for segment in np.split(series, positions)])
        if np.abs(shifts).min() >= min_shift_c:
            return positions, shifts
        del positions[np.abs(shifts).argmin()]
    return [], np.empty(0)


def _adjust_city(
    monthly: pd.DataFrame, min_months: int, min_shift_c: float
) -> pd.DataFrame:
    monthly = monthly.sort_values(["year", "month"], ignore_index=True)
    differences = monthly["neighbour_difference_c"].dropna()
    positions, shifts = _steps(differences.to_numpy(float), min_months, min_shift_c)
    break_shift = pd.Series(shifts, index=differences.index[positions]).reindex(
        monthly.index
    )
    adjustment = break_shift.fillna(0.0).shift(-1, fill_value=0.0)[::-1].cumsum()
    return monthly.assign(break_shift_c=break_shift, adjustment_c=adjustment)


def _neighbour_differences(
    daily: DataFrame, neighbours: DataFrame, min_neighbours: int
) -> DataFrame:
    anomalies = daily.select("city", "obs_date", col("anomaly").alias("value"))
    median = when(
        count("neighbour_value") >= min_neighbours, F.median("neighbour_value")
    )
    with_median = with_neighbour_values(
        anomalies, "obs_date", neighbours, median.alias("neighbour_median")
    )
    difference = F.median(col("value") - col("neighbour_median")).alias(
        "neighbour_difference_c"
    )
    return (
        with_year_and_month(with_median, "obs_date")
        .groupBy(*_MONTH_KEYS)
        .agg(difference)
    )


def series_break_detection(
    observations: DataFrame,
    cities: DataFrame,
    radius_km: float = 200.0,
    min_neighbours: int = 3,
    min_months: int = 6,
    min_shift_c: float = 0.5,
) -> DataFrame:
    """Return each city's monthly mean temperature, both as measured and as ``corrected_temperature``.

    ``neighbour_difference_c`` is the monthly median difference between the city's daily anomaly and its
    neighbours' median anomaly, which is robust to a break at a single neighbour. ``break_shift_c`` is set
    on the first month after a shift of at least ``min_shift_c`` that persists for at least ``min_months``.
    ``adjustment_c`` aligns earlier months with the current level, so new data needs no correction.
    Cities with too few neighbours are left unadjusted.

    Each ``applyInPandas`` group holds only one city's monthly values: twelve rows per year of history.
    """

    def adjust_city(monthly: pd.DataFrame) -> pd.DataFrame:
        return _adjust_city(monthly, min_months, min_shift_c)

    daily = materialize(daily_anomalies(observations))
    weighted_mean = (
        F.sum(col("avg_temperature") * col("n_rows")) / F.sum("n_rows")
    ).alias("avg_temperature")
    differences = _neighbour_differences(
        daily, neighbourhoods(cities, radius_km), min_neighbours
    )
    monthly = full_outer_join_all(
        [
            with_year_and_month(daily, "obs_date")
            .groupBy(*_MONTH_KEYS)
            .agg(weighted_mean),
            differences,
        ],
        _MONTH_KEYS,
    )
    adjusted = monthly.groupBy("city").applyInPandas(adjust_city, _RESULT_SCHEMA)
    return adjusted.withColumn(
        "corrected_temperature", col("avg_temperature") + col("adjustment_c")
    )


def corrected_warming_trend(series: DataFrame) -> DataFrame:
    """Return each city's warming trend before and after the corrections from :func:`series_break_detection`."""

    def compute_trend(column: str, alias: str) -> DataFrame:
        trends = warming_trend(
            series.select(*_MONTH_KEYS, col(column).alias("avg_temperature"))
        )
        return trends.select("city", col("trend_c_per_decade").alias(alias))

    break_counts = series.groupBy("city").agg(count("break_shift_c").alias("n_breaks"))
    measured = compute_trend("avg_temperature", "measured_c_per_decade")
    return full_outer_join_all(
        [
            break_counts,
            measured,
            compute_trend("corrected_temperature", "corrected_c_per_decade"),
        ],
        ["city"],
    )


def run_series_break_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and correct level shifts in each city's monthly temperatures relative to its neighbours."""
    return series_break_detection(
        read_observations(spark, data_dir), read_cities(spark, data_dir)
    )


def run_corrected_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's warming trend before and after correcting for station breaks."""
    return corrected_warming_trend(
        materialize(run_series_break_detection(spark, data_dir))
    )
