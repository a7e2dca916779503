"""DuckDB reference queries over the input tables for the summaries in :mod:`meteo_spark.plans.summaries`."""

from meteo_spark.functions.compass_sql import cardinal
from meteo_spark.plans.history_sql import APPENDED

_WIND_MEANS = """
    city, strftime(time, '%Y-%m-%d') AS day,
    avg(wind_gusts_10m_kmh) AS avg_wind_gusts_10m_kmh,
    avg(wind_speed_100m_kmh) AS avg_wind_speed_100m_kmh,
    avg(wind_speed_10m_kmh) AS avg_wind_speed_10m_kmh"""

_CLOUDY_DAYS = (
    "ceil(count(*) FILTER (cloud_cover_percent > 50) / 24)::BIGINT AS cloudy_days"
)


def cloudy_season_of(history_table: str) -> str:
    """Build the ``cloudy_season`` query for ``history_table``, summing each day's total once per row."""
    return f"""
SELECT city, year(time)::INT AS year, {_CLOUDY_DAYS}, round(sum(day_total), 2) AS total_precipitation_mm
FROM (SELECT *, sum(precipitation_mm) OVER (PARTITION BY city, time::DATE) AS day_total FROM {history_table})
GROUP BY ALL"""


WINTER_SUMMARY = """
SELECT city, year(time)::INT AS year, coalesce(month(time) % 12 < 3, false)::INT AS winter,
       avg(temperature_2m_c) AS avg_temperature, avg(apparent_temperature_c) AS avg_apparent_temperature,
       avg(snow_depth_m) AS avg_snow_depth, avg(snowfall_cm) AS avg_snowfall
FROM observations GROUP BY ALL"""

DAILY_WIND = f"SELECT {_WIND_MEANS} FROM observations GROUP BY ALL"

CLOUDY_SEASON = cloudy_season_of("observations")

SWITCH_TO_TRUE_TOTALS = f"""
SELECT city, year(time)::INT AS year, {_CLOUDY_DAYS}, round(sum(precipitation_mm), 2) AS total_precipitation_mm
FROM observations GROUP BY ALL"""

WIND_BY_DIRECTION = f"""
SELECT {cardinal("wind_direction_10m")} AS wind_direction_cardinal, avg(wind_speed_10m_kmh) AS average_wind_speed
FROM observations GROUP BY ALL"""

REFRESH_DAILY_WIND = f"""
WITH {APPENDED}
SELECT {_WIND_MEANS}, bool_or(origin = 'appended') AS refreshed FROM history GROUP BY ALL"""

REPORT_TABLES = f"""
data AS (FROM observations),
winter AS ({WINTER_SUMMARY}),
wind AS (SELECT * REPLACE (day::DATE AS day) FROM ({DAILY_WIND})),
cloudy_season AS ({CLOUDY_SEASON})"""
