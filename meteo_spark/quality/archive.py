"""Data quality checks and cleaning for the history: duplicates, out-of-range values, gaps and temperature outliers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    getbit,
    greatest,
    inline,
    lit,
    median,
    sequence,
    struct,
    unix_date,
    when,
)

from meteo_spark.functions.calendar import HOURS_PER_DAY, hour_number_to_timestamp
from meteo_spark.operators.joins import broadcast_if_small, null_safe_join
from meteo_spark.operators.periods import aggregate_by_date, hourly_means
from meteo_spark.operators.proximity import (
    NEIGHBOUR_RADIUS_KM,
    neighbourhoods,
    with_neighbour_values,
)
from meteo_spark.operators.ranking import SUM_DECIMALS
from meteo_spark.operators.rows import filter_not_null
from meteo_spark.operators.series import block_id, with_preceding_max
from meteo_spark.operators.totals import Totals
from meteo_spark.schemas import MEASURES
from meteo_spark.sources.datasets import read_cities, read_observations
from meteo_spark.sources.warehouse import Warehouse

DEDUPLICATED = "deduplicated"


def physical_limits(measure: str) -> tuple[int | None, int | None]:
    """Return the lower and upper bounds of a measure's valid range; ``None`` means unbounded."""
    if measure.endswith("_percent"):
        return 0, 100
    if measure.startswith("wind_direction"):
        return 0, 360
    if measure.startswith("soil_moisture") or measure == "is_day":
        return 0, 1
    if measure == "sunshine_duration_s":
        return 0, 3600
    if measure.endswith(("_mm", "_cm", "_kmh")) or measure == "snow_depth_m":
        return 0, None
    return None, None


def out_of_range(measure: str) -> str:
    """Build a SQL predicate that is true when a measure is outside its :func:`physical_limits`."""
    lower, upper = physical_limits(measure)
    conditions = [
        f"{measure} {op} {limit}"
        for op, limit in (("<", lower), (">", upper))
        if limit is not None
    ]
    return " OR ".join(conditions) or "false"


def deduplicate(observations: DataFrame) -> DataFrame:
    """Deduplicate by city and time, keeping the row with the fewest null measures.

    ``n_copies`` is the number of input rows for the key, ``n_versions`` the number of distinct rows, and
    ``n_missing`` the null count of the retained row. Ties are broken deterministically.

    Duplicates are rare, so they are detected from the key columns alone, and only those rows are compared.
    Partial aggregation runs within each task first, so a key can have any number of duplicates.
    """
    keys = ["city", "time"]
    n_missing = " + ".join(f"int({measure} IS NULL)" for measure in MEASURES)
    df = filter_not_null(observations, "time").selectExpr(
        *keys, f"{n_missing} AS n_missing", *MEASURES
    )
    duplicate_keys = broadcast_if_small(
        df.groupBy(*keys).count().filter(col("count") > 1).select(*keys)
    )

    versions = (
        null_safe_join(df, duplicate_keys, keys, "left_semi")
        .groupBy(*df.columns)
        .count()
    )
    most_complete = F.min(struct("n_missing", *MEASURES)).alias("kept")
    deduplicated = versions.groupBy(*keys).agg(
        F.sum("count").alias("n_copies"), count("*").alias("n_versions"), most_complete
    )
    unique_rows = null_safe_join(df, duplicate_keys, keys, "left_anti").selectExpr(
        "*", "1L AS n_copies", "1L AS n_versions"
    )
    return unique_rows.unionByName(
        deduplicated.select(*keys, "n_copies", "n_versions", "kept.*")
    )


def _profile_measures(observations: DataFrame, measures: Sequence[str]) -> DataFrame:
    profile_exprs = ", ".join(
        f"struct('{measure}' AS measure, count(*) AS n_rows, count(*) - count({measure}) AS n_null, "
        f"count_if({out_of_range(measure)}) AS n_out_of_range, "
        f"double(min({measure})) AS min_value, double(max({measure})) AS max_value)"
        for measure in measures
    )
    city_profiles = observations.groupBy("city").agg(
        expr(f"array({profile_exprs})").alias("profiles")
    )
    return city_profiles.select("city", inline("profiles"))


def measure_quality_report(observations: DataFrame) -> DataFrame:
    """Compute the null count, out-of-range count, minimum and maximum per city and measure.

    Spark skips whole-stage codegen for an aggregation this wide, so it is split into three that each
    read only their own columns. That is about twice as fast.
    """
    return reduce(
        DataFrame.union,
        (_profile_measures(observations, MEASURES[start::3]) for start in range(3)),
    )


def _with_previous_hour(hourly: DataFrame, value: Column) -> DataFrame:
    return with_preceding_max(
        hourly, "previous", value, ["city"], ["hour"], block_id("hour")
    )


def coverage_totals() -> Totals:
    """Return the daily aggregates that :func:`coverage_gaps` can use in place of the observations."""
    return {"covered": expr("bit_or(shiftleft(2, hour(time)))")}


def _coverage_boundaries(observations: DataFrame) -> DataFrame:
    """Return the first (flagged by ``opens``) and last ``hour`` of each run of covered hours per city and day.

    Each day's hours are shuffled as a single bitmask, and a fully covered day produces two rows.
    """
    daily_coverage = aggregate_by_date(observations, **coverage_totals())
    hour = col("hour_of_day")
    has_previous, has_current, has_next = (
        getbit("covered", hour + offset) == 1 for offset in range(3)
    )
    return (
        daily_coverage.withColumn(
            "hour_of_day", explode(lit(list(range(HOURS_PER_DAY))))
        )
        .filter(has_current & ~(has_previous & has_next))
        .select(
            "city",
            (unix_date("obs_date") * HOURS_PER_DAY + hour).alias("hour"),
            (~has_previous).alias("opens"),
        )
    )


def coverage_gaps(observations: DataFrame) -> DataFrame:
    """Find each city's runs of clock hours that have no observations and lie between two covered hours."""
    first_missing = col("previous") + 1
    return (
        _with_previous_hour(_coverage_boundaries(observations), col("hour"))
        .filter(col("opens") & (first_missing < col("hour")))
        .select(
            "city",
            hour_number_to_timestamp(first_missing).alias("gap_start"),
            hour_number_to_timestamp("hour").alias("gap_end"),
            (col("hour") - first_missing).cast("bigint").alias("missing_hours"),
        )
    )


def fill_temperature_gaps(observations: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample temperature hourly per city, linearly interpolating short gaps and flagging them as ``filled``.

    Gaps longer than ``max_gap_hours`` are not filled.
    """
    hourly = hourly_means(observations, "temperature_2m_c").withColumnRenamed(
        "temperature_2m_c", "value"
    )
    step_hours = col("hour") - col("previous.hour")
    hours_to_fill = when(step_hours <= max_gap_hours + 1, step_hours - 1).otherwise(0)
    hours_back = col("hours_back")
    interpolated = (
        col("value") + (col("previous.value") - col("value")) * hours_back / step_hours
    )
    return (
        _with_previous_hour(hourly, struct("hour", "value"))
        .withColumn("hours_back", explode(sequence(lit(0), hours_to_fill)))
        .select(
            "city",
            hour_number_to_timestamp(col("hour") - hours_back).alias("hour_start"),
            when(hours_back > 0, interpolated)
            .otherwise(col("value"))
            .alias("temperature_c"),
            (hours_back > 0).alias("filled"),
        )
    )


def neighbour_temperature_check(
    observations: DataFrame,
    cities: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_neighbours: int = 3,
    tolerance_c: float = 10.0,
) -> DataFrame:
    """Find the city-hours whose temperature deviates from the neighbours' median by more than ``tolerance_c``.

    The median is bounded by the minimum and maximum, which are cheap to compute, so it is only
    calculated for the few hours that deviate enough from one of those bounds.
    """
    hourly = hourly_means(observations, "temperature_2m_c").withColumnRenamed(
        "temperature_2m_c", "value"
    )
    neighbour_pairs = neighbourhoods(cities, radius_km)
    value = col("value")
    neighbour_value = col("neighbour_value")
    aggregates = (
        F.min(neighbour_value).alias("lowest"),
        F.max(neighbour_value).alias("highest"),
        count(neighbour_value).alias("n_neighbours"),
    )
    max_deviation = greatest(value - col("lowest"), col("highest") - value)
    candidates = with_neighbour_values(
        hourly, "hour", neighbour_pairs, *aggregates
    ).filter((col("n_neighbours") >= min_neighbours) & (max_deviation >= tolerance_c))
    return (
        candidates.join(neighbour_pairs.filter(col("city") != col("neighbour")), "city")
        .join(
            hourly.toDF("neighbour", "hour", "neighbour_value"), ["neighbour", "hour"]
        )
        .groupBy(
            "city",
            hour_number_to_timestamp("hour").alias("hour_start"),
            value.alias("temperature_c"),
        )
        .agg(
            median(neighbour_value).alias("neighbour_median_c"),
            count("*").alias("n_neighbours"),
        )
        .filter(
            F.round(
                F.abs(col("temperature_c") - col("neighbour_median_c")), SUM_DECIMALS
            )
            > tolerance_c
        )
    )


def run_deduplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history deduplicated by city and time, and show where duplicates conflicted."""
    deduplicated = Warehouse.scratch(spark).replace(
        DEDUPLICATED, deduplicate(read_observations(spark, data_dir))
    )
    return deduplicated.select(
        "city",
        "time",
        "n_copies",
        "n_versions",
        "n_missing",
        "temperature_2m_c",
        "wind_speed_10m_kmh",
    )


def run_measure_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure per city: nulls, minimum, maximum and out-of-range values."""
    return measure_quality_report(read_observations(spark, data_dir))


def run_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of hours that are missing from each city's history."""
    return coverage_gaps(read_observations(spark, data_dir))


def run_fill_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly temperature series per city, with gaps of up to six hours interpolated."""
    return fill_temperature_gaps(read_observations(spark, data_dir))


def run_neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly temperatures that are outliers relative to nearby cities."""
    return neighbour_temperature_check(
        read_observations(spark, data_dir), read_cities(spark, data_dir)
    )
