"""Conversion of wind directions to compass points."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, floor, get, lit, when

from meteo_spark.functions.columns import ColumnOrName, as_column

# The eight compass points, clockwise from north, and the label for null or invalid directions.
COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
UNKNOWN_DIRECTION = "Unknown"

_SECTOR_DEGREES = 360 / len(COMPASS_POINTS)


def compass_sector(degrees: ColumnOrName) -> Column:
    """Return a direction's index in ``COMPASS_POINTS``, or null if it is outside 0 to 360 degrees.

    Each sector is centred on its compass point and includes its lower bound.
    """
    degrees = as_column(degrees)
    sector = floor((degrees + _SECTOR_DEGREES / 2) / _SECTOR_DEGREES) % len(
        COMPASS_POINTS
    )
    return when(degrees.between(0, 360), sector.cast("int"))


def sector_label(sector: ColumnOrName) -> Column:
    """Return the compass point for a sector index from :func:`compass_sector`."""
    points = array(*map(lit, COMPASS_POINTS))
    return coalesce(get(points, sector), lit(UNKNOWN_DIRECTION))


def cardinal(degrees: ColumnOrName) -> Column:
    """Return a direction's compass point, or ``Unknown`` if it is null or outside 0 to 360 degrees."""
    return sector_label(compass_sector(degrees))
