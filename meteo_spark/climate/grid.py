"""Interpolation of city temperatures onto a regular grid, for maps and locations without observations."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    ceil,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    when,
)

from meteo_spark.climate.temperature import TEMPERATURE, temperatures
from meteo_spark.functions.geo import EARTH_RADIUS_KM, great_circle_km
from meteo_spark.operators.joins import broadcast_if_small
from meteo_spark.operators.periods import aggregate_by_date
from meteo_spark.operators.ranking import MEAN_DECIMALS
from meteo_spark.operators.rows import filter_not_null
from meteo_spark.sources.datasets import read_cities, read_observations


def _grid_weights(
    cities: DataFrame, points_per_degree: int, radius_km: float
) -> DataFrame:
    """Compute weights for grid points within ``radius_km`` of each city, using a bounding box to find candidates."""
    radius_deg = math.degrees(radius_km / EARTH_RADIUS_KM)
    lat = col("lat")
    n_lon_points = 360 * points_per_degree
    excludes_poles = F.abs(lat) + radius_deg < 90
    lon_delta = degrees(asin(math.sin(math.radians(radius_deg)) / cos(radians(lat))))
    lon_delta = when(excludes_poles, lon_delta).otherwise(180.0)
    west = floor((col("lon") - lon_delta) * points_per_degree)
    east = ceil((col("lon") + lon_delta) * points_per_degree)
    row_indices = sequence(
        floor((lat - radius_deg) * points_per_degree),
        ceil((lat + radius_deg) * points_per_degree),
    )
    candidates = (
        filter_not_null(cities, "lat", "lon")
        .withColumn("row", explode(row_indices))
        .withColumn(
            "column", explode(sequence(west, least(east, west + n_lon_points - 1)))
        )
        .withColumn("grid_lat", col("row") / points_per_degree)
        .withColumn(
            "grid_lon",
            pmod(col("column") + n_lon_points // 2, lit(n_lon_points))
            / points_per_degree
            - 180,
        )
    )
    distance = great_circle_km("lat", "lon", "grid_lat", "grid_lon")
    in_radius = candidates.filter((F.abs("grid_lat") <= 90) & (distance <= radius_km))
    return in_radius.select(
        "city",
        "grid_lat",
        "grid_lon",
        (1 / greatest(distance, lit(1.0)) ** 2).alias("weight"),
    )


def daily_temperature_grid(
    observations: DataFrame,
    cities: DataFrame,
    points_per_degree: int = 2,
    radius_km: float = 100.0,
) -> DataFrame:
    """Interpolate the daily mean temperature at each grid point from the cities within ``radius_km``.

    Weights are inverse squared distances, with a minimum distance of 1 km. Points with no city in range are omitted.
    Daily means are repartitioned by date before the join fans them out, so the expanded rows are never shuffled.
    """
    daily_means = aggregate_by_date(
        temperatures(observations), avg(TEMPERATURE).alias("mean")
    ).repartition("obs_date")
    joined = daily_means.join(
        broadcast_if_small(_grid_weights(cities, points_per_degree, radius_km)), "city"
    )
    weighted_mean = F.round(
        F.sum(col("mean") * col("weight")) / F.sum("weight"), MEAN_DECIMALS
    )
    by_date_and_point = joined.groupBy("obs_date", "grid_lat", "grid_lon")
    return by_date_and_point.agg(
        count("*").alias("n_cities"), weighted_mean.alias("temperature_c")
    )


def run_daily_temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the cities' daily mean temperatures onto a half-degree grid."""
    return daily_temperature_grid(
        read_observations(spark, data_dir), read_cities(spark, data_dir)
    )
