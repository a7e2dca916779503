"""The standard reports.

Dashboards rely on their established definitions, some of which differ from what the titles suggest.
The defaults preserve those definitions, and keyword arguments select the alternatives. All history
rows are included, even duplicates, and rows with a null time are grouped under a null year.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, struct, to_date, year

from meteo_spark.functions.calendar import day_key, winter_flag
from meteo_spark.functions.units import seconds_to_hours
from meteo_spark.operators.ranking import (
    MEAN_DECIMALS,
    SUM_DECIMALS,
    top_k,
    top_k_by_threshold,
    top_n,
    with_rank,
)
from meteo_spark.operators.rows import (
    filter_months,
    filter_not_null,
    filter_since_year,
    with_year_and_month,
)
from meteo_spark.operators.totals import mean_of, sum_of
from meteo_spark.plans.history import HISTORY
from meteo_spark.plans.summaries import cloudy_season, wind_by_date
from meteo_spark.sources.datasets import read_observations


def _group_by_city_and_year(observations: DataFrame) -> GroupedData:
    return observations.groupBy("city", year("time").alias("year"))


def yearly_avg_temperature(
    observations: DataFrame, since: int | None = None
) -> DataFrame:
    """Compute the mean temperature per city and year."""
    recent = filter_since_year(observations, since)
    return _group_by_city_and_year(recent).agg(
        mean_of(recent, "temperature_2m_c").alias("avg_temp_yearly")
    )


def windiest_winter_days(
    wind: DataFrame, n: int = 3, scope: Literal["list", "city", "global"] = "list"
) -> DataFrame:
    """Rank the December to February days in the ``wind`` table by mean wind speed at 10 m.

    ``list`` returns the first ``n`` rows of the per-city rankings sorted by city code, so it
    usually covers only one city. ``city`` returns the top ``n`` per city and ``global`` the top ``n``
    across all cities; both include ties and exclude days with a null speed.
    """
    if scope not in ("list", "city", "global"):
        raise ValueError(f"unknown scope {scope!r}")
    speed_col = "avg_wind_speed_10m_kmh"
    rank_col = "rank_windiest_days"
    days = filter_months(wind, "day").select(
        "city", day_key("day").alias("day"), speed_col
    )
    if scope == "list":
        return top_n(
            top_k(days, rank_col, speed_col, n, ["city"], MEAN_DECIMALS),
            ["city", rank_col, "day"],
            n,
        )
    return top_k(
        filter_not_null(days, speed_col),
        rank_col,
        speed_col,
        n,
        ["city"] if scope == "city" else [],
        MEAN_DECIMALS,
    )


def cloudy_days_rank(season: DataFrame) -> DataFrame:
    """Rank the cities in the ``cloudy_season`` table by cloudy days within each year."""
    return with_rank(season, "rank_cloudy_days", "cloudy_days", by=["year"])


def peak_wind_100m(observations: DataFrame, k: int = 3) -> DataFrame:
    """Return each city's top ``k`` observations by wind speed at 100 m, including ties.

    All results may come from one stormy day; use :func:`peak_wind_days` for at most one row per day.
    """
    return top_k_by_threshold(
        observations.select("city", "time", "wind_speed_100m_kmh"),
        "wind_speed_100m_kmh",
        k,
        ["city"],
    )


def peak_wind_days(observations: DataFrame, k: int = 3) -> DataFrame:
    """Return each city's top ``k`` days by peak wind at 100 m, including ties, with the earliest peak time."""
    speed_col = "max_wind_speed_100m_kmh"
    peak_sort_key = struct((-col("wind_speed_100m_kmh")).alias("negated"), "time")
    daily_peaks = (
        filter_not_null(observations, "time", "wind_speed_100m_kmh")
        .groupBy("city", to_date("time").alias("day"))
        .agg(F.min(peak_sort_key).alias("peak"))
        .select(
            "city",
            day_key("day").alias("day"),
            (-col("peak.negated")).alias(speed_col),
            col("peak.time").alias("peak_time"),
        )
    )
    return top_k(daily_peaks, "wind_rank", speed_col, k, ["city"])


def wettest_year(season: DataFrame) -> DataFrame:
    """Return each city's year with the highest precipitation in the ``cloudy_season`` table, including ties."""
    wettest = top_k(season, "rank", "total_precipitation_mm", 1, ["city"])
    return wettest.select("city", "year", "total_precipitation_mm")


def temperature_radiation_trend(observations: DataFrame) -> DataFrame:
    """Compute yearly mean temperature and shortwave radiation, sorted by city and year."""
    yearly_means = _group_by_city_and_year(observations).agg(
        avg("temperature_2m_c").alias("avg_temperature"),
        avg("shortwave_radiation").alias("avg_shortwave_radiation"),
    )
    return yearly_means.select(
        "year", "city", "avg_temperature", "avg_shortwave_radiation"
    ).orderBy("city", "year")


def _yearly_snowfall(
    observations: DataFrame, winter_only: bool, *aggregates: Column
) -> DataFrame:
    filtered = filter_months(observations) if winter_only else observations
    snowfall = sum_of(filtered, "snowfall_cm").alias("total_snowfall")
    return _group_by_city_and_year(filter_not_null(filtered, "city")).agg(
        *aggregates, snowfall
    )


def snowfall_by_year(observations: DataFrame, winter_only: bool = False) -> DataFrame:
    """Sum snowfall for each city-year with winter observations, using all months unless ``winter_only``."""
    yearly_totals = _yearly_snowfall(
        observations, winter_only, F.max(winter_flag("time")).alias("winter")
    )
    return yearly_totals.filter(col("winter") == 1)


def snowfall_rank(observations: DataFrame, winter_only: bool = False) -> DataFrame:
    """Rank cities by total snowfall within each year, using all months unless ``winter_only``."""
    yearly_totals = _yearly_snowfall(observations, winter_only)
    ranked = with_rank(
        yearly_totals, "snowfall_rank", "total_snowfall", ["year"], SUM_DECIMALS
    )
    return ranked.select("city", "year", "snowfall_rank", "total_snowfall").orderBy(
        "year", "snowfall_rank"
    )


def cloud_cover_by_city(
    observations: DataFrame, since: int | None = 2000, ranked: bool = False
) -> DataFrame:
    """List cities by ascending mean cloud cover. ``ranked`` adds ``cloud_cover_rank``, where 1 is the cloudiest."""
    cover_col = "avg_cloud_cover_percent"
    city_means = (
        filter_since_year(observations, since)
        .groupBy("city")
        .agg(avg("cloud_cover_percent").alias(cover_col))
    )
    if ranked:
        city_means = with_rank(
            city_means, "cloud_cover_rank", cover_col, decimals=MEAN_DECIMALS
        )
    return city_means.orderBy(cover_col, "city")


def sunniest_cities(
    observations: DataFrame, since: int | None = 1980, k: int = 3
) -> DataFrame:
    """Return the top ``k`` cities by total sunshine hours, including ties."""
    city_totals = (
        filter_since_year(observations, since)
        .groupBy("city")
        .agg(F.sum("sunshine_duration_s").alias("seconds"))
    )
    sunniest = top_k(city_totals, "rank", "seconds", k, decimals=SUM_DECIMALS)
    return sunniest.select(
        "city", seconds_to_hours("seconds").alias("total_sunshine_hours")
    )


def hottest_months(observations: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` city-months by maximum temperature, breaking ties by city, year and month."""
    monthly_max = (
        with_year_and_month(filter_not_null(observations, "temperature_2m_c"))
        .groupBy("city", "year", "month")
        .agg(F.max("temperature_2m_c").alias("max_monthly_temp"))
    )
    return top_n(monthly_max, [desc("max_monthly_temp"), "city", "year", "month"], n)


# Maps each report name to its function and source table.
STANDARD_REPORTS = {
    report.__name__: (report, table)
    for report, table in (
        (yearly_avg_temperature, HISTORY),
        (windiest_winter_days, "wind"),
        (cloudy_days_rank, "cloudy_season"),
        (peak_wind_100m, HISTORY),
        (peak_wind_days, HISTORY),
        (wettest_year, "cloudy_season"),
        (temperature_radiation_trend, HISTORY),
        (snowfall_by_year, HISTORY),
        (snowfall_rank, HISTORY),
        (cloud_cover_by_city, HISTORY),
        (sunniest_cities, HISTORY),
        (hottest_months, HISTORY),
    )
}


def run_yearly_avg_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean temperature per city and year."""
    return yearly_avg_temperature(read_observations(spark, data_dir))


def run_windiest_winter_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first three rows of the windiest winter days, sorted by city and rank."""
    return windiest_winter_days(wind_by_date(read_observations(spark, data_dir)))


def run_windiest_winter_days_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's three windiest winter days, including ties."""
    return windiest_winter_days(
        wind_by_date(read_observations(spark, data_dir)), scope="city"
    )


def run_cloudy_days_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by cloudy days within each year, and include their precipitation."""
    return cloudy_days_rank(cloudy_season(read_observations(spark, data_dir)))


def run_peak_wind_100m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's top three observations by wind speed at 100 m, including ties."""
    return peak_wind_100m(read_observations(spark, data_dir))


def run_peak_wind_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's top three days by peak wind speed at 100 m, including ties."""
    return peak_wind_days(read_observations(spark, data_dir))


def run_wettest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's year with the most row-weighted precipitation, including ties."""
    return wettest_year(cloudy_season(read_observations(spark, data_dir)))


def run_temperature_radiation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean temperature and solar radiation per city and year."""
    return temperature_radiation_trend(read_observations(spark, data_dir))


def run_snowfall_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total snowfall for each city-year with winter observations."""
    return snowfall_by_year(read_observations(spark, data_dir))


def run_snowfall_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by total snowfall within each year."""
    return snowfall_rank(read_observations(spark, data_dir))


def run_cloud_cover_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cities from clearest to cloudiest since 2000."""
    return cloud_cover_by_city(read_observations(spark, data_dir))


def run_sunniest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three cities with the most sunshine since 1980, including ties."""
    return sunniest_cities(read_observations(spark, data_dir))


def run_hottest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five city-months by maximum temperature."""
    return hottest_months(read_observations(spark, data_dir))
