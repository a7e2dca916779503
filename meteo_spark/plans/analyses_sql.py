"""DuckDB reference queries that compute the expected results of :mod:`meteo_spark.plans.analyses`."""

from meteo_spark.sources.csv_files_sql import DELIVERED

ANALYSE_STORED_HISTORY = f"""
WITH {DELIVERED},
stored AS MATERIALIZED (
    SELECT *, year(time)::INT AS year, time::DATE AS day, month(time) IN (12, 1, 2) AS in_winter,
           date_diff('hour', lag(date_trunc('hour', time)) OVER (PARTITION BY city ORDER BY time),
                     date_trunc('hour', time)) - 1 AS skipped
    FROM (FROM observations UNION ALL BY NAME FROM delivered) WHERE time IS NOT NULL
),
hot AS (
    SELECT city, day, day - (row_number() OVER (PARTITION BY city ORDER BY day))::INT AS run
    FROM (SELECT DISTINCT city, day FROM stored WHERE temperature_2m_c >= 30)
),
waves AS (SELECT city, year(min(day)) AS year FROM hot GROUP BY city, run HAVING count(*) >= 3),
windiest AS (
    SELECT city, year, round(avg(wind_speed_10m_kmh), 9) AS speed FROM stored WHERE in_winter
    GROUP BY city, year, day HAVING speed IS NOT NULL ORDER BY speed DESC, city, day LIMIT 3
)
SELECT city, year,
       (SELECT count(*) FROM waves WHERE waves.city = stored.city AND waves.year = stored.year) AS n_heat_waves,
       sum(greatest(skipped, 0))::BIGINT AS missing_hours,
       avg(temperature_2m_c) FILTER (year >= 1980) AS avg_temp_yearly,
       sum(snowfall_cm) FILTER (in_winter) AS winter_snowfall,
       (SELECT count(*) FROM windiest w WHERE w.city = stored.city AND w.year = stored.year) AS n_windiest_days
FROM stored GROUP BY city, year"""
