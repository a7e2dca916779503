"""Extreme value analysis: return levels per city, for building codes and insurance."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    log,
    log1p,
    stddev_samp,
    when,
    year,
)

from meteo_spark.operators.rows import filter_not_null
from meteo_spark.sources.datasets import read_observations

EXTREME_MEASURES = ("temperature_2m_c", "precipitation_mm", "wind_gusts_10m_kmh")


def extreme_return_levels(
    observations: DataFrame,
    measures: Sequence[str] = EXTREME_MEASURES,
    return_years: Sequence[int] = (10, 50, 100),
) -> DataFrame:
    """Estimate the level of each measure that a city's annual maximum exceeds with probability ``1 / return_years``.

    Fits a Gumbel distribution to the annual maxima using their mean and sample standard deviation, so the level
    is null without at least two distinct maxima. Incomplete years and outliers are not filtered out.
    """
    by_city_year = filter_not_null(observations, "time").groupBy("city", year("time"))
    maxima = by_city_year.agg(*(F.max(name).alias(name) for name in measures)).unpivot(
        "city", [*measures], "measure", "peak"
    )
    fits = (
        filter_not_null(maxima, "peak")
        .groupBy("city", "measure")
        .agg(
            count("*").alias("n_years"),
            F.max("peak").alias("record_value"),
            avg("peak").alias("mean"),
            when(
                F.max("peak") > F.min("peak"),
                stddev_samp("peak") * math.sqrt(6) / math.pi,
            ).alias("scale"),
        )
    )
    reduced_variate = -log(-log1p(-1 / col("return_years")))
    level = col("mean") + col("scale") * (reduced_variate - np.euler_gamma)
    periods = fits.withColumn("return_years", explode(lit(list(return_years))))
    return periods.select(
        "city",
        "measure",
        "return_years",
        "n_years",
        "record_value",
        level.alias("return_level"),
    )


def run_extreme_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's 10-, 50- and 100-year return levels for temperature, hourly precipitation and gusts."""
    return extreme_return_levels(read_observations(spark, data_dir))
