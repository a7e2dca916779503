"""Simple extracts of the observation history for analysts' charts and spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, year

from meteo_spark.functions.calendar import calendar_date, day_key, winter_flag
from meteo_spark.functions.compass import cardinal
from meteo_spark.functions.units import count_above, hours_to_days, seconds_to_hours
from meteo_spark.operators.joins import broadcast_if_small, with_group_aggregates
from meteo_spark.operators.periods import (
    aggregate_by_date,
    aggregate_by_month,
    aggregate_by_year,
)
from meteo_spark.operators.ranking import (
    MEAN_DECIMALS,
    SUM_DECIMALS,
    top_k,
    top_n,
    with_rank,
)
from meteo_spark.operators.rows import (
    filter_months,
    filter_not_null,
    filter_since_year,
    with_year_and_month,
)
from meteo_spark.plans.reports import cloud_cover_by_city, yearly_avg_temperature
from meteo_spark.plans.summaries import CLOUDY_THRESHOLD_PERCENT, winter_summary
from meteo_spark.sources.datasets import read_observations


def with_winter_means(observations: DataFrame, winter_df: DataFrame) -> DataFrame:
    """Join observations to the winter means from table ``winter`` on city and year, dropping unmatched rows."""
    winter_means = broadcast_if_small(
        winter_df.filter(col("winter") == 1).drop("winter")
    )
    return observations.withColumn("year", year("time")).join(
        winter_means, ["city", "year"]
    )


def run_winter_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract temperature and snow depth for all observations from December to February."""
    return filter_months(read_observations(spark, data_dir)).select(
        "city", "time", "temperature_2m_c", "snow_depth_m"
    )


def run_recent_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract temperature and cloud cover for all observations since 2000."""
    recent_df = filter_since_year(read_observations(spark, data_dir), 2000)
    return recent_df.select("city", "time", "temperature_2m_c", "cloud_cover_percent")


def run_complete_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract observations with non-null city, time, temperature, precipitation and wind speed."""
    required_cols = [
        "city",
        "time",
        "temperature_2m_c",
        "precipitation_mm",
        "wind_speed_10m_kmh",
    ]
    return filter_not_null(read_observations(spark, data_dir), *required_cols).select(
        *required_cols
    )


def run_dated_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every temperature with its year and month, for pivoting."""
    return with_year_and_month(read_observations(spark, data_dir)).select(
        "city", "time", "year", "month", "temperature_2m_c"
    )


def run_wind_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each observation's cardinal wind direction at 10 m and 100 m, to compare directions by height."""
    direction_cols = (
        cardinal(f"wind_direction_{height}").alias(f"direction_{height}")
        for height in ("10m", "100m")
    )
    return read_observations(spark, data_dir).select("city", "time", *direction_cols)


def run_snow_against_winter_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's snow depth with the winter mean for its city and year."""
    observations = read_observations(spark, data_dir)
    joined_df = with_winter_means(observations, winter_summary(observations))
    return joined_df.select("city", "year", "time", "snow_depth_m", "avg_snow_depth")


def run_precipitation_against_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's precipitation with the total for its city and day."""
    day = calendar_date("time").alias("day")
    df = read_observations(spark, data_dir).select(
        "city", "time", day, "precipitation_mm"
    )
    return with_group_aggregates(
        df,
        ["city", "day"],
        F.sum("precipitation_mm").alias("daily_total_precipitation"),
    )


def run_temperature_against_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's temperature with the mean for its city and year."""
    df = with_year_and_month(read_observations(spark, data_dir)).select(
        "city", "time", "year", "temperature_2m_c"
    )
    return with_group_aggregates(
        df, ["city", "year"], avg("temperature_2m_c").alias("avg_temp_yearly")
    )


def run_rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per city and day, using the keys of table ``wind`` so the counts can weight its means."""
    grouped = read_observations(spark, data_dir).groupBy(
        "city", calendar_date("time").alias("day")
    )
    return grouped.agg(count("*").alias("n_rows")).withColumn("day", day_key("day"))


def run_frost_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and below-freezing observations per city, split into winter and non-winter."""
    grouped = read_observations(spark, data_dir).groupBy(
        "city", winter_flag("time").alias("winter")
    )
    return grouped.agg(
        count("*").alias("n_rows"),
        count_if(col("temperature_2m_c") < 0).alias("n_frost"),
    )


def run_monthly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature, humidity and pressure per city and month."""
    measures = ("temperature_2m_c", "relative_humidity_2m_percent", "pressure_msl_hpa")
    return aggregate_by_month(
        read_observations(spark, data_dir),
        *(avg(name).alias(f"avg_{name}") for name in measures),
    )


def run_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum rain, snowfall and sunshine over all rows per city and year."""
    measures = ("rain_mm", "snowfall_cm", "sunshine_duration_s")
    return aggregate_by_year(
        read_observations(spark, data_dir),
        *(F.sum(name).alias(f"total_{name}") for name in measures),
    )


def run_monthly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute maximum temperature, gust speed and hourly precipitation per city and month."""
    measures = ("temperature_2m_c", "wind_gusts_10m_kmh", "precipitation_mm")
    return aggregate_by_month(
        read_observations(spark, data_dir),
        *(F.max(name).alias(f"max_{name}") for name in measures),
    )


def run_cloudy_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and cloudy observations (cloud cover above 50%) per city and month."""
    cloudy_count = count_above("cloud_cover_percent", CLOUDY_THRESHOLD_PERCENT).alias(
        "n_cloudy"
    )
    return aggregate_by_month(
        read_observations(spark, data_dir), count("*").alias("n_rows"), cloudy_count
    )


def run_yearly_sunshine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sunshine duration per city and year, in hours and in whole 24-hour days."""
    hours = seconds_to_hours(F.round(F.sum("sunshine_duration_s"), SUM_DECIMALS))
    aggregates = F.round(hours, 2).alias("sunshine_hours"), hours_to_days(hours).alias(
        "sunshine_days"
    )
    return aggregate_by_year(read_observations(spark, data_dir), *aggregates)


def run_weather_codes_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct weather codes per city and year."""
    return (
        with_year_and_month(read_observations(spark, data_dir))
        .select("city", "year", "weather_code")
        .distinct()
    )


def run_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily minimum and maximum temperatures, sorted by city and date."""
    extremes = F.min("temperature_2m_c").alias("min_temperature"), F.max(
        "temperature_2m_c"
    ).alias("max_temperature")
    return aggregate_by_date(read_observations(spark, data_dir), *extremes).orderBy(
        "city", "obs_date"
    )


def run_warmest_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's years by their mean temperature."""
    yearly_df = yearly_avg_temperature(read_observations(spark, data_dir))
    return with_rank(
        yearly_df, "warmth_rank", "avg_temp_yearly", ["city"], MEAN_DECIMALS
    )


def run_cloud_cover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by their mean cloud cover since 2000."""
    return cloud_cover_by_city(read_observations(spark, data_dir), ranked=True)


def run_deepest_snow_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top three years by maximum snow depth, including ties."""
    yearly_df = aggregate_by_year(
        read_observations(spark, data_dir),
        F.max("snow_depth_m").alias("max_snow_depth"),
    )
    return top_k(
        filter_not_null(yearly_df, "max_snow_depth"),
        "depth_rank",
        "max_snow_depth",
        3,
        ["city"],
    )


def run_strongest_gusts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten strongest gusts on record, breaking ties by city and time."""
    non_null_df = filter_not_null(
        read_observations(spark, data_dir), "wind_gusts_10m_kmh"
    )
    gusts = non_null_df.select("city", "time", "wind_gusts_10m_kmh")
    return top_n(gusts, [desc("wind_gusts_10m_kmh"), "city", "time"], 10)
