"""Row-level filters and projections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, month

from meteo_spark.functions.calendar import WINTER_MONTHS, year_start


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def filter_months(
    df: DataFrame, column: str = "time", months: Sequence[int] = WINTER_MONTHS
) -> DataFrame:
    """Keep rows whose timestamp, date or date string falls in one of ``months``."""
    return df.filter(month(column).isin(*months))


def filter_since_year(df: DataFrame, year: int | None) -> DataFrame:
    """Keep rows from the start of ``year`` onwards, or all rows if it is ``None``.

    The filter compares the timestamp rather than its year, so that Parquet can skip row groups. The stored
    history also has the partition column ``year``, which is filtered to enable partition pruning.
    """
    if year is None:
        return df
    filtered = df.filter(col("time") >= year_start(year))
    return filtered.filter(col("year") >= year) if "year" in df.columns else filtered


def with_year_and_month(df: DataFrame, column: str = "time") -> DataFrame:
    """Add ``year`` and ``month`` columns derived from a timestamp, date or date string."""
    return df.withColumns({"year": F.year(column), "month": month(column)})


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced downstream.

    Spark pushes a filter below a projection by inlining the projected expression, once per
    reference. It can't do so with the output of a generator, so the value is passed through ``explode``.
    """
    return df.withColumn(name, expression).withColumn(name, explode(array(name)))
