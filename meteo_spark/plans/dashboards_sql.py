"""DuckDB reference queries that compute the expected results of :mod:`meteo_spark.plans.dashboards`."""

from meteo_spark.functions.compass_sql import cardinal

LABEL_OBSERVATIONS = f"""
SELECT city, time, year(time)::INT AS year, month(time)::INT AS month, strftime(time, '%Y-%m-%d') AS day,
       coalesce(month(time) % 12 < 3, false)::INT AS winter,
       wind_direction_10m, {cardinal("wind_direction_10m")} AS cardinal_direction
FROM observations"""

OBSERVATIONS_IN_CONTEXT = """
SELECT city, time, precipitation_mm, temperature_2m_c,
       sum(precipitation_mm) OVER (PARTITION BY city, time::DATE) AS daily_total_precipitation,
       avg(temperature_2m_c) OVER (PARTITION BY city, year(time)) AS avg_temp_yearly
FROM observations"""

PERIOD_SUMMARIES = " UNION ALL ".join(
    f"""
SELECT city, '{grain}' AS grain, date_trunc('{grain}', time)::DATE AS period_start, count(*) AS n_rows,
       avg(temperature_2m_c) AS avg_temperature, min(temperature_2m_c) AS min_temperature,
       max(temperature_2m_c) AS max_temperature, sum(precipitation_mm) AS total_precipitation_mm,
       sum(sunshine_duration_s) / 3600 AS sunshine_hours
FROM observations WHERE time IS NOT NULL GROUP BY ALL"""
    for grain in ("day", "month", "year")
)

CITY_LEAGUE_TABLE = """
WITH means AS (
    SELECT city, avg(cloud_cover_percent) AS cloud, avg(temperature_2m_c) AS warmth, avg(wind_speed_10m_kmh) AS wind
    FROM observations WHERE time >= '2000-01-01' GROUP BY ALL
)
SELECT city, location_name,
       cloud AS avg_cloud_cover_percent, (rank() OVER (ORDER BY round(cloud, 9) DESC))::INT AS cloud_cover_rank,
       warmth AS avg_temperature, (rank() OVER (ORDER BY round(warmth, 9) DESC))::INT AS temperature_rank,
       wind AS avg_wind_speed_10m_kmh, (rank() OVER (ORDER BY round(wind, 9) DESC))::INT AS wind_rank
FROM means LEFT JOIN cities USING (city)"""

REGIONAL_ROLLUP = " UNION ALL ".join(
    f"""
SELECT year(time)::INT AS year, '{level}' AS area_level, {area}, count(DISTINCT city) AS n_cities, count(*) AS n_rows,
       avg(temperature_2m_c) AS avg_temperature, max(wind_gusts_10m_kmh) AS max_gust_kmh
FROM observations LEFT JOIN cities USING (city) WHERE time IS NOT NULL GROUP BY ALL"""
    for level, area in (
        ("region", "country, region_name"),
        ("country", "country, NULL"),
        ("all", "NULL, NULL"),
    )
)
