"""DuckDB reference queries over the input tables for the reports in :mod:`meteo_spark.plans.reports`."""

from meteo_spark.plans.summaries_sql import CLOUDY_SEASON, DAILY_WIND

_WINTER_DAYS_RANKED = f"""
SELECT city, day, avg_wind_speed_10m_kmh, (rank() OVER by_speed)::INT AS rank_windiest_days
FROM ({DAILY_WIND}) WHERE month(day::DATE) % 12 < 3
WINDOW by_speed AS (PARTITION BY city ORDER BY round(avg_wind_speed_10m_kmh, 9) DESC NULLS LAST)"""

YEARLY_AVG_TEMPERATURE = """
SELECT city, year(time)::INT AS year, avg(temperature_2m_c) AS avg_temp_yearly FROM observations GROUP BY ALL"""

WINDIEST_WINTER_DAYS = (
    f"FROM ({_WINTER_DAYS_RANKED}) ORDER BY city, rank_windiest_days, day LIMIT 3"
)

WINDIEST_WINTER_DAYS_BY_CITY = f"""
FROM ({_WINTER_DAYS_RANKED}) WHERE rank_windiest_days <= 3 AND avg_wind_speed_10m_kmh IS NOT NULL"""

CLOUDY_DAYS_RANK = f"""
WITH season AS ({CLOUDY_SEASON})
SELECT *, (SELECT count(*) + 1 FROM season other
           WHERE other.year IS NOT DISTINCT FROM season.year AND other.cloudy_days > season.cloudy_days
          )::INT AS rank_cloudy_days
FROM season"""

PEAK_WIND_100M = """
SELECT city, time, wind_speed_100m_kmh FROM observations
QUALIFY rank() OVER (PARTITION BY city ORDER BY wind_speed_100m_kmh DESC NULLS LAST) <= 3"""

PEAK_WIND_DAYS = """
WITH days AS (
    SELECT city, strftime(time, '%Y-%m-%d') AS day, max(wind_speed_100m_kmh) AS max_wind_speed_100m_kmh,
           first(time ORDER BY wind_speed_100m_kmh DESC, time) AS peak_time
    FROM observations WHERE time IS NOT NULL AND wind_speed_100m_kmh IS NOT NULL GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY city ORDER BY max_wind_speed_100m_kmh DESC))::INT AS wind_rank
FROM days QUALIFY wind_rank <= 3"""

WETTEST_YEAR = f"""
SELECT * EXCLUDE cloudy_days FROM ({CLOUDY_SEASON})
QUALIFY total_precipitation_mm IS NOT DISTINCT FROM max(total_precipitation_mm) OVER (PARTITION BY city)"""

TEMPERATURE_RADIATION_TREND = """
SELECT year(time)::INT AS year, city,
       avg(temperature_2m_c) AS avg_temperature, avg(shortwave_radiation) AS avg_shortwave_radiation
FROM observations GROUP BY ALL"""

SNOWFALL_BY_YEAR = """
SELECT city, year(time)::INT AS year, 1 AS winter, sum(snowfall_cm) AS total_snowfall
FROM observations GROUP BY ALL HAVING bool_or(month(time) % 12 < 3)"""

SNOWFALL_RANK = """
WITH years AS (SELECT city, year(time)::INT AS year, sum(snowfall_cm) AS total_snowfall FROM observations GROUP BY ALL)
SELECT city, year, (rank() OVER by_total)::INT AS snowfall_rank, total_snowfall FROM years
WINDOW by_total AS (PARTITION BY year ORDER BY round(total_snowfall, 6) DESC NULLS LAST)"""

CLOUD_COVER_BY_CITY = """
SELECT city, avg(cloud_cover_percent) AS avg_cloud_cover_percent
FROM observations WHERE time >= '2000-01-01' GROUP BY ALL"""

SUNNIEST_CITIES = """
WITH sunshine AS (
    SELECT city, sum(sunshine_duration_s) AS seconds FROM observations WHERE time >= '1980-01-01' GROUP BY ALL
)
SELECT city, seconds / 3600 AS total_sunshine_hours FROM sunshine
QUALIFY rank() OVER (ORDER BY round(seconds, 6) DESC NULLS LAST) <= 3"""

HOTTEST_MONTHS = """
SELECT city, year(time)::INT AS year, month(time)::INT AS month, max(temperature_2m_c) AS max_monthly_temp
FROM observations WHERE temperature_2m_c IS NOT NULL GROUP BY ALL
ORDER BY max_monthly_temp DESC, city, year NULLS FIRST, month LIMIT 5"""
