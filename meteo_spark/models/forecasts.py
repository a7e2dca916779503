"""Short-range forecasts, trained on earlier years and evaluated on later ones.

Each forecast uses only observations from before its target time, which avoids data leakage.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    month,
    struct,
    unix_date,
    when,
    year,
)

from meteo_spark.climate.temperature import TEMPERATURE, temperatures
from meteo_spark.functions.calendar import hour_number_to_timestamp, year_start
from meteo_spark.operators.periods import aggregate_by_date, aggregate_by_hour
from meteo_spark.operators.regression import least_squares
from meteo_spark.operators.rows import filter_not_null
from meteo_spark.operators.series import with_previous_value
from meteo_spark.sources.datasets import read_observations
from meteo_spark.storage import materialize

FIRST_TEST_YEAR = 2015

# Shrink the predicted change toward zero, as if this many extra training days had shown no change.
_PRIOR_DAYS = 30

# Lower bounds of the precipitation intensity classes, in mm per hour.
_INTENSITY_CLASSES_MM = (0.0, 0.2, 0.5, 1.0, 2.0)

# Pseudo-count, in hours, used to smooth a group's probability toward that of the broader group.
_PRIOR_HOURS = 10


def _clipped_difference(value: Column, baseline: Column, limit: float) -> Column:
    difference = coalesce(value - baseline, lit(0.0))
    return least(greatest(difference, lit(-limit)), lit(limit))


def forecast_next_day_temperature(
    observations: DataFrame,
    first_test_year: int = FIRST_TEST_YEAR,
    max_deviation_c: float = 10.0,
) -> DataFrame:
    """Forecast each city's daily mean temperature from the previous day, from ``first_test_year`` onward.

    A single linear model for all cities predicts the day-over-day change. A day that starts cold and ends
    warm signals continued warming, while a day far from the monthly normal tends to revert to it.
    With less training data, the forecast shrinks toward no change. Deviations are clipped to
    ``max_deviation_c``, because larger ones are more often sensor spikes than real weather.
    """
    temperature = col(TEMPERATURE)
    hour = F.hour("time")
    mean = col("mean")
    daily = aggregate_by_date(
        temperatures(observations),
        avg(temperature).alias("mean"),
        avg(when(hour < 3, temperature)).alias("night"),
        avg(when(hour >= 21, temperature)).alias("evening"),
    )
    is_train = year("obs_date") < first_test_year
    monthly_normal = avg(when(is_train, mean)).over(
        Window.partitionBy("city", month("obs_date"))
    )
    features = {
        "anomaly": _clipped_difference(mean, monthly_normal, max_deviation_c),
        "night": _clipped_difference(col("night"), mean, max_deviation_c),
        "evening": _clipped_difference(col("evening"), mean, max_deviation_c),
    }
    features_df = daily.withColumns({**features, "day": unix_date("obs_date")})
    lagged_df = materialize(
        with_previous_value(
            features_df, struct(mean.alias("previous_c"), *features), ["city"], "day"
        ).select("city", "obs_date", mean.alias("actual_c"), "previous.*")
    )

    train_df = lagged_df.filter(is_train).withColumn(
        "change", col("actual_c") - col("previous_c")
    )
    fit = least_squares(train_df, "change", list(features)).first()
    terms = (
        col(name) * (weight or 0.0)
        for name, weight in zip(features, fit.coefficients, strict=True)
    )
    shrinkage_factor = fit.n_rows / (fit.n_rows + _PRIOR_DAYS)
    forecast = col("previous_c") + shrinkage_factor * (
        (fit.intercept or 0.0) + sum(terms)
    )
    return lagged_df.filter(~is_train).select(
        "city",
        col("obs_date").alias("target_date"),
        "previous_c",
        "actual_c",
        forecast.alias("forecast_c"),
    )


def _with_previous_hour_conditions(observations: DataFrame) -> DataFrame:
    """Pair each observed hour with the previous hour's precipitation and cloud classes, dropping hours after a gap."""
    hourly = aggregate_by_hour(
        filter_not_null(observations, "precipitation_mm"),
        F.max("precipitation_mm").alias("amount"),
        avg("cloud_cover_percent").alias("cover"),
    )
    intensity = sum(
        (col("amount") > bound).cast("int") for bound in _INTENSITY_CLASSES_MM
    )
    cloud_class = when(
        col("cover").between(0, 100), floor(col("cover") / 10)
    ).otherwise(-1)
    conditions = struct(intensity.alias("intensity"), cloud_class.alias("cloud"))
    return with_previous_value(hourly, conditions, ["city"], "hour").select(
        "city",
        hour_number_to_timestamp("hour").alias("target_hour"),
        (col("amount") > 0).alias("is_wet"),
        "previous.*",
    )


def forecast_next_hour_rain(
    observations: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Forecast each hour's precipitation probability from the previous hour, from ``first_test_year`` onward.

    The probability is how often the same conditions (precipitation intensity and cloud cover in tenths)
    were followed by a wet hour. Rare conditions are smoothed toward the rate for their intensity class,
    and unseen conditions fall back to a persistence prior.
    """
    test_start = year_start(first_test_year)
    train_df = _with_previous_hour_conditions(
        observations.filter(col("time") < test_start)
    )
    counts = train_df.groupBy("intensity", "cloud").agg(
        count("*").alias("n"), count_if("is_wet").alias("n_wet")
    )

    def smooth(prior: Column, n_wet: Column, n: Column) -> Column:
        return (n_wet + _PRIOR_HOURS * prior) / (n + _PRIOR_HOURS)

    persistence_prior = when(col("intensity") > 0, 0.8).otherwise(0.05)
    window = Window.partitionBy("intensity")
    intensity_prior = smooth(
        persistence_prior, F.sum("n_wet").over(window), F.sum("n").over(window)
    )
    wet_probs = counts.select(
        "intensity",
        "cloud",
        smooth(intensity_prior, col("n_wet"), col("n")).alias("chance"),
    )

    test_df = _with_previous_hour_conditions(
        observations.filter(col("time") >= test_start - expr("INTERVAL 1 HOUR"))
    )
    # Safe to broadcast: 6 intensity classes x 12 cloud classes is at most 72 rows.
    return test_df.join(broadcast(wet_probs), ["intensity", "cloud"], "left").select(
        "city",
        "target_hour",
        "is_wet",
        coalesce("chance", persistence_prior).alias("wet_probability"),
    )


def run_forecast_next_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the next-day mean temperature model and backtest it from 2015 onward."""
    return forecast_next_day_temperature(read_observations(spark, data_dir))


def run_forecast_next_hour_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the next-hour precipitation probability model and backtest it from 2015 onward."""
    return forecast_next_hour_rain(read_observations(spark, data_dir))
