"""Geospatial distance and coordinate functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

from meteo_spark.functions.columns import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the great-circle distance between two points given in degrees (haversine formula)."""
    lat_a, lon_a, lat_b, lon_b = map(radians, (lat_a, lon_a, lat_b, lon_b))
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )


def cartesian_km(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """Return Earth-centred x, y and z coordinates, which need no special handling at the poles or date line."""
    lat, lon = radians(lat), radians(lon)
    return (
        EARTH_RADIUS_KM * cos(lat) * cos(lon),
        EARTH_RADIUS_KM * cos(lat) * sin(lon),
        EARTH_RADIUS_KM * sin(lat),
    )
