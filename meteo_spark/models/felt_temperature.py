"""Linear regression of apparent temperature on air temperature, humidity and wind speed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from meteo_spark.operators.regression import least_squares
from meteo_spark.operators.rows import filter_not_null
from meteo_spark.sources.datasets import read_observations

_FEATURES = {
    "temperature_coef": "temperature_2m_c",
    "humidity_coef": "relative_humidity_2m_percent",
    "wind_coef": "wind_speed_10m_kmh",
}


def apparent_temperature_model(observations: DataFrame) -> DataFrame:
    """Fit a linear model per city on unscaled features. Estimates are null if there is no unique solution."""
    target = "apparent_temperature_c"
    features = list(_FEATURES.values())
    fits = least_squares(
        filter_not_null(observations, target, *features), target, features, by=["city"]
    )
    estimates = {
        "intercept": col("intercept"),
        **{name: col("coefficients")[index] for index, name in enumerate(_FEATURES)},
        "rmse": col("rmse"),
    }
    output_cols = (
        when(col("is_unique"), estimate).alias(name)
        for name, estimate in estimates.items()
    )
    return fits.select("city", "n_rows", *output_cols)


def run_apparent_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress apparent temperature on air temperature, humidity and wind speed for each city."""
    return apparent_temperature_model(read_observations(spark, data_dir))
