"""Unit conversions and threshold exceedance counts."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, count_if

from meteo_spark.functions.calendar import HOURS_PER_DAY
from meteo_spark.functions.columns import ColumnOrName, as_column


def hours_to_days(hours: ColumnOrName) -> Column:
    """Convert hours to whole days, rounding up."""
    return ceil(as_column(hours) / HOURS_PER_DAY)


def seconds_to_hours(seconds: ColumnOrName) -> Column:
    """Convert seconds to fractional hours."""
    return as_column(seconds) / 3600


def kmh_to_metres_per_second(speed: ColumnOrName) -> Column:
    """Convert a speed from km/h to m/s."""
    return as_column(speed) / 3.6


def count_above(value: ColumnOrName, threshold: float) -> Column:
    """Return an aggregate that counts values strictly above ``threshold``, ignoring nulls."""
    return count_if(as_column(value) > threshold)
