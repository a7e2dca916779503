"""DuckDB reference queries that compute the expected results of :mod:`meteo_spark.plans.extracts`."""

from meteo_spark.functions.compass_sql import cardinal
from meteo_spark.plans import reports_sql, summaries_sql


def _per_year(aggregates: str) -> str:
    return f"SELECT city, year(time)::INT AS year, {aggregates} FROM observations WHERE time IS NOT NULL GROUP BY ALL"


def _per_month(aggregates: str) -> str:
    return _per_year(f"month(time)::INT AS month, {aggregates}")


WINTER_OBSERVATIONS = "SELECT city, time, temperature_2m_c, snow_depth_m FROM observations WHERE month(time) % 12 < 3"

RECENT_OBSERVATIONS = """
SELECT city, time, temperature_2m_c, cloud_cover_percent FROM observations WHERE year(time) >= 2000"""

COMPLETE_OBSERVATIONS = """
FROM (SELECT city, time, temperature_2m_c, precipitation_mm, wind_speed_10m_kmh FROM observations)
WHERE COLUMNS(*) IS NOT NULL"""

DATED_TEMPERATURES = """
SELECT city, time, year(time)::INT AS year, month(time)::INT AS month, temperature_2m_c FROM observations"""

WIND_DIRECTIONS = f"""
SELECT city, time,
       {cardinal("wind_direction_10m")} AS direction_10m, {cardinal("wind_direction_100m")} AS direction_100m
FROM observations"""

SNOW_AGAINST_WINTER_MEAN = f"""
SELECT city, year, time, snow_depth_m, avg_snow_depth
FROM (SELECT *, year(time)::INT AS year FROM observations) JOIN ({summaries_sql.WINTER_SUMMARY}) USING (city, year)
WHERE winter = 1"""

PRECIPITATION_AGAINST_DAY = """
SELECT city, time, time::DATE AS day, precipitation_mm,
       sum(precipitation_mm) OVER (PARTITION BY city, time::DATE) AS daily_total_precipitation
FROM observations"""

TEMPERATURE_AGAINST_YEAR = """
SELECT city, time, year(time)::INT AS year, temperature_2m_c,
       avg(temperature_2m_c) OVER (PARTITION BY city, year(time)) AS avg_temp_yearly
FROM observations"""

ROWS_PER_DAY = "SELECT city, strftime(time, '%Y-%m-%d') AS day, count(*) AS n_rows FROM observations GROUP BY ALL"

FROST_BY_SEASON = """
SELECT city, coalesce(month(time) % 12 < 3, false)::INT AS winter,
       count(*) AS n_rows, count(*) FILTER (temperature_2m_c < 0) AS n_frost
FROM observations GROUP BY ALL"""

MONTHLY_AVERAGES = _per_month("""
    avg(temperature_2m_c) AS avg_temperature_2m_c,
    avg(relative_humidity_2m_percent) AS avg_relative_humidity_2m_percent,
    avg(pressure_msl_hpa) AS avg_pressure_msl_hpa""")

YEARLY_TOTALS = _per_year("""
    sum(rain_mm) AS total_rain_mm, sum(snowfall_cm) AS total_snowfall_cm,
    sum(sunshine_duration_s) AS total_sunshine_duration_s""")

MONTHLY_PEAKS = _per_month("""
    max(temperature_2m_c) AS max_temperature_2m_c, max(wind_gusts_10m_kmh) AS max_wind_gusts_10m_kmh,
    max(precipitation_mm) AS max_precipitation_mm""")

CLOUDY_OBSERVATIONS = _per_month(
    "count(*) AS n_rows, count(*) FILTER (cloud_cover_percent > 50) AS n_cloudy"
)

YEARLY_SUNSHINE = _per_year("""
    round(round(sum(sunshine_duration_s), 6) / 36) / 100 AS sunshine_hours,
    ceil(round(sum(sunshine_duration_s), 6) / 86400)::BIGINT AS sunshine_days""")

WEATHER_CODES_SEEN = (
    "SELECT DISTINCT city, year(time)::INT AS year, weather_code FROM observations"
)

DAILY_EXTREMES = """
SELECT city, time::DATE AS obs_date, min(temperature_2m_c) AS min_temperature, max(temperature_2m_c) AS max_temperature
FROM observations WHERE time IS NOT NULL GROUP BY ALL"""

WARMEST_YEARS = f"""
SELECT *, (rank() OVER (PARTITION BY city ORDER BY round(avg_temp_yearly, 9) DESC NULLS LAST))::INT AS warmth_rank
FROM ({reports_sql.YEARLY_AVG_TEMPERATURE})"""

CLOUD_COVER_RANK = f"""
SELECT *, (rank() OVER (ORDER BY round(avg_cloud_cover_percent, 9) DESC NULLS LAST))::INT AS cloud_cover_rank
FROM ({reports_sql.CLOUD_COVER_BY_CITY})"""

DEEPEST_SNOW_YEARS = f"""
SELECT *, (rank() OVER (PARTITION BY city ORDER BY max_snow_depth DESC))::INT AS depth_rank
FROM ({_per_year("max(snow_depth_m) AS max_snow_depth")}) WHERE max_snow_depth IS NOT NULL QUALIFY depth_rank <= 3"""

STRONGEST_GUSTS = """
SELECT city, time, wind_gusts_10m_kmh FROM observations WHERE wind_gusts_10m_kmh IS NOT NULL
ORDER BY wind_gusts_10m_kmh DESC, city, time NULLS FIRST LIMIT 10"""
