"""Weibull fits of each city's wind speed at hub height, for wind farm planning."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from meteo_spark.operators.joins import broadcast_if_small, null_safe_join
from meteo_spark.sources.datasets import read_observations
from meteo_spark.storage import materialize

# Newton's method converges quadratically, so a relative step this small leaves an error of about 1e-12.
_CONVERGENCE_TOLERANCE = 1e-6


def _estimate_initial_shape(speeds: DataFrame) -> DataFrame:
    """Estimate each city's shape from the variance of its log speeds, with bounds that bracket the solution.

    ``depth`` is the maximum log speed minus the mean log speed. The maximum-likelihood shape lies
    between ``1 / depth`` and ``(1 + ln n) / depth``.
    """
    log_speed = col("log_speed")
    count = col("count")
    mean = F.sum(count * log_speed) / F.sum(count)
    max_minus_mean = F.max(log_speed) - mean
    city_stats = speeds.groupBy("city").agg(
        F.sum(count).alias("n_values"),
        F.max(log_speed).alias("top"),
        when((F.count("*") > 1) & (max_minus_mean > 0), max_minus_mean).alias("depth"),
        F.abs(F.sum(count * log_speed * log_speed) / F.sum(count) - mean * mean).alias(
            "variance"
        ),
    )
    lower_bound = 1 / col("depth")
    upper_bound = (1 + log("n_values")) / col("depth")
    moment_estimate = try_divide(lit(math.pi / math.sqrt(6)), sqrt("variance"))
    shape = when(
        col("depth").isNotNull(),
        least(greatest(moment_estimate, lower_bound), upper_bound),
    )
    return city_stats.withColumns(
        {"low": lower_bound, "high": upper_bound, "shape": shape}
    ).drop("variance")


def _refine_shape(speeds: DataFrame, fits: DataFrame) -> DataFrame:
    """Run one Newton step for all cities at once, falling back to bisection where it would go out of bounds."""
    fit_columns = ["city", "n_values", "top", "depth", "low", "high", "shape"]
    shape = col("shape")
    shifted_log = col("log_speed") - col("top")
    weight = col("count") * exp(shape * shifted_log)
    mean = F.sum(weight * shifted_log) / F.sum(weight)
    moments = (
        null_safe_join(speeds, fits, ["city"])
        .groupBy(*fit_columns)
        .agg(
            F.sum(weight).alias("weight"),
            mean.alias("mean"),
            (
                F.sum(weight * shifted_log * shifted_log) / F.sum(weight) - mean * mean
            ).alias("variance"),
        )
    )
    residual = col("mean") + col("depth") - 1 / shape
    bracketed = moments.withColumns(
        {
            "low": when(residual < 0, shape).otherwise(col("low")),
            "high": when(residual > 0, shape).otherwise(col("high")),
            "newton": shape - residual / (col("variance") + 1 / (shape * shape)),
        }
    )
    in_bounds = col("newton").between(
        col("low") * (1 - _CONVERGENCE_TOLERANCE),
        col("high") * (1 + _CONVERGENCE_TOLERANCE),
    )
    step = (
        when(in_bounds, col("newton")).otherwise((col("low") + col("high")) / 2) - shape
    )
    log_mean_power = log(col("weight") / col("n_values")) + step * col("mean")
    return bracketed.select(
        *fit_columns[:-1],
        (shape + step).alias("shape"),
        exp(col("top") + log_mean_power / (shape + step)).alias("scale"),
        (F.abs(step) > _CONVERGENCE_TOLERANCE * shape).alias("moving"),
    )


def weibull_wind_fit(observations: DataFrame) -> DataFrame:
    """Return the maximum-likelihood Weibull shape and scale of each city's positive wind speeds at 100 m.

    Both are null for fewer than two distinct speeds. The history is scanned once and aggregated into
    counts per speed, and the few iterations of the fit run over those counts.
    """
    speed = col("wind_speed_100m_kmh")
    counts = observations.filter(speed > 0).groupBy("city", speed).count()
    speeds = materialize(counts.select("city", log(speed).alias("log_speed"), "count"))
    fits = broadcast_if_small(_refine_shape(speeds, _estimate_initial_shape(speeds)))
    while not fits.filter("moving").isEmpty():
        fits = broadcast_if_small(_refine_shape(speeds, fits))
    return fits.selectExpr(
        "city", "n_values", "shape AS weibull_shape", "scale AS weibull_scale_kmh"
    )


def run_weibull_wind_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each city's wind speed at 100 m."""
    return weibull_wind_fit(read_observations(spark, data_dir))
