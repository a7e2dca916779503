"""Calendar arithmetic on wall-clock timestamps.

Weather timestamps have no time zone. This module avoids Spark's ``date_trunc`` and ``timestampdiff``,
which use the session time zone and can shift by an hour at daylight-saving transitions. Hours and
minutes are counted from the Unix epoch instead, which also makes them cheap to group, sort and subtract.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    floor,
    get,
    hour,
    lit,
    minute,
    month,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)

from meteo_spark.functions.columns import ColumnOrName, as_column

WINTER_MONTHS = (12, 1, 2)
HOURS_PER_DAY = 24


def year_start(year: int) -> Column:
    """Return midnight on 1 January of ``year``."""
    return lit(f"{year:04d}-01-01").cast("timestamp_ntz")


def calendar_date(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def day_key(time: ColumnOrName) -> Column:
    """Format a timestamp as a ``yyyy-MM-dd`` string."""
    return calendar_date(time).cast("string")


def winter_flag(time: ColumnOrName, months: Sequence[int] = WINTER_MONTHS) -> Column:
    """Return 1 for winter months, and 0 for other months or a null timestamp."""
    return when(month(time).isin(*months), 1).otherwise(0)


def winter_year(time: ColumnOrName) -> Column:
    """Return the winter season's year, with December assigned to the following year."""
    return F.year(time) + (month(time) == 12).cast("int")


def season_name(time: ColumnOrName) -> Column:
    """Return the northern hemisphere meteorological season, or null for a null timestamp."""
    seasons = array(*map(lit, ("winter", "spring", "summer", "autumn")))
    return get(seasons, (month(time) % 12 / 3).cast("int"))


def hour_number(time: ColumnOrName) -> Column:
    """Return hours since the Unix epoch, rounded down (negative before 1970)."""
    return unix_date(calendar_date(time)).cast("bigint") * HOURS_PER_DAY + hour(time)


def minute_number(time: ColumnOrName) -> Column:
    """Return minutes since the Unix epoch, rounded down (negative before 1970)."""
    return hour_number(time) * 60 + minute(time)


def hour_number_to_timestamp(epoch_hour: ColumnOrName) -> Column:
    """Convert an :func:`hour_number` value to the timestamp at the start of that hour."""
    return timestamp_add("HOUR", as_column(epoch_hour), year_start(1970))


def minute_number_to_timestamp(epoch_minute: ColumnOrName) -> Column:
    """Convert a :func:`minute_number` value to the timestamp at the start of that minute."""
    return timestamp_add("MINUTE", as_column(epoch_minute), year_start(1970))


def period_start(time: ColumnOrName, hours: int = 1) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned interval of ``hours`` hours."""
    return hour_number_to_timestamp(floor(hour_number(time) / hours) * hours)


def as_instant(time: ColumnOrName) -> Column:
    """Interpret a whole-second wall-clock timestamp as a UTC instant, as required for watermarks."""
    return timestamp_seconds((as_column(time) - year_start(1970)).cast("bigint"))


def as_wall_clock(instant: ColumnOrName) -> Column:
    """Convert an instant to its UTC wall-clock timestamp. Inverse of :func:`as_instant`."""
    return timestamp_add("MICROSECOND", unix_micros(instant), year_start(1970))
