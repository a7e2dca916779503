"""Dashboard datasets: labelled observations, drill-down summaries and city rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
    year,
)

from meteo_spark.functions.calendar import calendar_date, day_key, winter_flag
from meteo_spark.functions.compass import cardinal
from meteo_spark.functions.units import seconds_to_hours
from meteo_spark.operators.joins import broadcast_if_small, null_safe_join
from meteo_spark.operators.ranking import MEAN_DECIMALS, with_rank
from meteo_spark.operators.rows import (
    filter_not_null,
    filter_since_year,
    with_year_and_month,
)
from meteo_spark.sources.datasets import read_cities, read_observations


def label_observations(observations: DataFrame) -> DataFrame:
    """Label each observation with the calendar fields and cardinal direction used by dashboard filters."""
    return with_year_and_month(observations).select(
        "city",
        "time",
        "year",
        "month",
        day_key("time").alias("day"),
        winter_flag("time").alias("winter"),
        "wind_direction_10m",
        cardinal("wind_direction_10m").alias("cardinal_direction"),
    )


def observations_in_context(observations: DataFrame) -> DataFrame:
    """Enrich each observation with its city's daily total precipitation and yearly mean temperature.

    Both are derived from aggregates per city and day, so the observations are joined once and never sorted.
    """
    base_cols = ["city", "time", "precipitation_mm", "temperature_2m_c"]
    df = observations.select(*base_cols, calendar_date("time").alias("day"))
    daily_df = df.groupBy("city", "day").agg(
        F.sum("precipitation_mm").alias("daily_total_precipitation"),
        F.sum("temperature_2m_c").alias("temperature_sum"),
        count("temperature_2m_c").alias("n_temperatures"),
    )
    year_window = Window.partitionBy("city", year("day"))
    yearly_mean = try_divide(
        F.sum("temperature_sum").over(year_window),
        F.sum("n_temperatures").over(year_window),
    )
    stats_df = daily_df.select(
        "city", "day", "daily_total_precipitation", yearly_mean.alias("avg_temp_yearly")
    )
    return null_safe_join(df, broadcast_if_small(stats_df), ["city", "day"]).drop("day")


def period_summaries(observations: DataFrame) -> DataFrame:
    """Aggregate each city's weather by day, then roll the daily aggregates up to months and years."""
    daily_df = (
        filter_not_null(observations, "time")
        .groupBy("city", calendar_date("time").alias("day"))
        .agg(
            count("*").alias("n_rows"),
            F.sum("temperature_2m_c").alias("temperature_sum"),
            count("temperature_2m_c").alias("n_temperatures"),
            F.min("temperature_2m_c").alias("lowest"),
            F.max("temperature_2m_c").alias("highest"),
            F.sum("precipitation_mm").alias("precipitation"),
            F.sum("sunshine_duration_s").alias("sunshine"),
        )
    )
    starts = {
        "day": col("day"),
        "month": trunc("day", "month"),
        "year": trunc("day", "year"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return (
        daily_df.select("*", inline(array(*periods)))
        .groupBy("city", "grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            try_divide(F.sum("temperature_sum"), F.sum("n_temperatures")).alias(
                "avg_temperature"
            ),
            F.min("lowest").alias("min_temperature"),
            F.max("highest").alias("max_temperature"),
            F.sum("precipitation").alias("total_precipitation_mm"),
            seconds_to_hours(F.sum("sunshine")).alias("sunshine_hours"),
        )
    )


def city_league_table(
    observations: DataFrame, cities: DataFrame, since: int | None = 2000
) -> DataFrame:
    """Return each city's name and its ranks by mean cloud cover, temperature and wind speed."""
    rank_specs = (
        ("cloud_cover_percent", "avg_cloud_cover_percent", "cloud_cover_rank"),
        ("temperature_2m_c", "avg_temperature", "temperature_rank"),
        ("wind_speed_10m_kmh", "avg_wind_speed_10m_kmh", "wind_rank"),
    )
    mean_exprs = (avg(measure).alias(mean_col) for measure, mean_col, _ in rank_specs)
    df = (
        filter_since_year(observations, since)
        .groupBy("city")
        .agg(*mean_exprs)
        .join(cities, "city", "left")
    )
    output_cols = ["city", "location_name"]
    for _, mean_col, rank_col in rank_specs:
        df = with_rank(df, rank_col, mean_col, decimals=MEAN_DECIMALS)
        output_cols += [mean_col, rank_col]
    return df.select(*output_cols)


def regional_rollup(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """Roll up yearly weather by region, country and overall. ``area_level`` distinguishes totals from unknown areas."""
    city_years = (
        filter_not_null(observations, "time")
        .groupBy("city", year("time").alias("year"))
        .agg(
            count("*").alias("n_rows"),
            F.sum("temperature_2m_c").alias("temperature_sum"),
            count("temperature_2m_c").alias("n_temperatures"),
            F.max("wind_gusts_10m_kmh").alias("max_gust_kmh"),
        )
    )
    level = expr(
        "CASE WHEN grouping(country) = 1 THEN 'all' WHEN grouping_id() > 0 THEN 'country' ELSE 'region' END"
    )
    keys = ["year", "country", "region_name"]
    rollup_df = (
        city_years.join(cities, "city", "left")
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.alias("area_level"),
            count("*").alias("n_cities"),
            F.sum("n_rows").alias("n_rows"),
            try_divide(F.sum("temperature_sum"), F.sum("n_temperatures")).alias(
                "avg_temperature"
            ),
            F.max("max_gust_kmh").alias("max_gust_kmh"),
        )
    )
    return rollup_df.select(
        "year",
        "area_level",
        *keys[1:],
        "n_cities",
        "n_rows",
        "avg_temperature",
        "max_gust_kmh"
    )


def run_label_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each observation with its calendar fields, winter flag and cardinal wind direction."""
    return label_observations(read_observations(spark, data_dir))


def run_observations_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each observation with its city's daily total precipitation and yearly mean temperature."""
    return observations_in_context(read_observations(spark, data_dir))


def run_period_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each city by day, month and year in a single drill-down table."""
    return period_summaries(read_observations(spark, data_dir))


def run_city_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by mean cloud cover, temperature and wind speed since 2000."""
    return city_league_table(
        read_observations(spark, data_dir), read_cities(spark, data_dir)
    )


def run_regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly weather from cities to regions, countries and the whole network."""
    return regional_rollup(
        read_observations(spark, data_dir), read_cities(spark, data_dir)
    )
