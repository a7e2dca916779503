"""Timestamp and number parsing. Malformed input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    octet_length,
    regexp_replace,
    split,
    transform,
    when,
)

from meteo_spark.functions.columns import ColumnOrName, as_column

_DIGITS_TO_OVERFLOW = 309
_NOT_DECIMAL = r"[^0-9,.:+ eETNa-]|[+-]NaN"
_MAY_OVERFLOW = r"[eE]\+?0*[1-9]\d\d|[1-9]\d{200}"


def _parse_minute(text: ColumnOrName, separator: str) -> Column:
    # A cast alone would also accept a bare year, a date without a time or a timestamp with a time zone.
    text = as_column(text)
    is_well_formed = text.rlike(rf"\A(?!0000)\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d\z")
    return when(is_well_formed, text.try_cast("timestamp_ntz"))


def parse_archive_time(text: ColumnOrName) -> Column:
    """Parse a wall-clock timestamp in the CSV archive format, e.g. ``1999-01-31T23:00``."""
    return _parse_minute(text, "T")


def parse_live_time(text: ColumnOrName) -> Column:
    """Parse a wall-clock timestamp in the live feed format, e.g. ``2025-01-31 23:45``."""
    return _parse_minute(text, " ")


def _mask_infinite(cell: Column) -> Column:
    return when(F.abs(cell.try_cast("double")) == float("inf"), "?").otherwise(cell)


def mask_non_numeric(line: ColumnOrName) -> Column:
    """Mask cells in a CSV line that Java would parse as numbers but that are not finite decimals.

    Examples include ``1d``, ``0x1p3``, ``Infinity`` and ``1e999``. Nearly all lines take a fast path
    that checks the whole line once, which is much cheaper than a regex match per cell.
    """
    line = as_column(line)
    is_clean = (octet_length(line) < _DIGITS_TO_OVERFLOW) & line.rlike(
        r"\A[0-9,.:T-]*+\z"
    )
    masked = regexp_replace(line, _NOT_DECIMAL, "?")
    overflow_masked = array_join(transform(split(masked, ","), _mask_infinite), ",")
    return (
        when(is_clean, line)
        .when(line.rlike(_MAY_OVERFLOW), overflow_masked)
        .otherwise(masked)
    )
