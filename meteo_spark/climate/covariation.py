"""Covariation of daily temperature anomalies across cities: correlations and principal components."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt, unix_date, when

from meteo_spark.climate.temperature import daily_anomalies
from meteo_spark.operators.crossproducts import pair_sums
from meteo_spark.operators.eigen import leading_eigenvectors
from meteo_spark.sources.datasets import read_observations
from meteo_spark.storage import materialize

# Treat a series as constant (up to rounding) if its squared deviations total less than this share of its sum of squares.
_CONSTANT_TOLERANCE = 1e-12


def _build_anomaly_series(observations: DataFrame) -> DataFrame:
    return materialize(
        daily_anomalies(observations).select(
            col("city").alias("series"),
            unix_date("obs_date").alias("position"),
            col("anomaly").alias("value"),
        )
    )


def _sum_squared_deviations(sum_col: str, sum_sq_col: str) -> Column:
    centered_sum_sq = col(sum_sq_col) - col(sum_col) * col(sum_col) / col("n")
    return when(
        centered_sum_sq > _CONSTANT_TOLERANCE * col(sum_sq_col), centered_sum_sq
    )


def city_temperature_correlation(
    observations: DataFrame, min_days: int = 3
) -> DataFrame:
    """Correlate daily anomalies for each city pair over their common dates; null if either series is constant."""
    anomalies = _build_anomaly_series(observations)
    sums = pair_sums(anomalies, anomalies.select("series").distinct().count())
    co_moment = col("sum_ab") - col("sum_a") * col("sum_b") / col("n")
    return sums.filter((col("a") < col("b")) & (col("n") >= min_days)).select(
        col("a").alias("city_a"),
        col("b").alias("city_b"),
        col("n").cast("bigint").alias("n_days"),
        (
            co_moment
            / sqrt(
                _sum_squared_deviations("sum_a", "sum_aa")
                * _sum_squared_deviations("sum_b", "sum_bb")
            )
        ).alias("correlation"),
    )


def temperature_patterns(observations: DataFrame, n_patterns: int = 3) -> DataFrame:
    """Compute the leading modes of temperature variability across cities (empirical orthogonal functions).

    These are the leading eigenvectors of the cross-product matrix of the cities' daily anomalies, with missing
    days treated as zero anomaly. ``variance_share`` is each pattern's explained variance ratio.
    """
    eigenvectors = leading_eigenvectors(_build_anomaly_series(observations), n_patterns)
    return eigenvectors.toDF("pattern_no", "city", "variance_share", "loading")


def run_city_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily temperature anomalies for each pair of cities."""
    return city_temperature_correlation(read_observations(spark, data_dir))


def run_temperature_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three leading modes of temperature variability across all cities."""
    return temperature_patterns(read_observations(spark, data_dir))
