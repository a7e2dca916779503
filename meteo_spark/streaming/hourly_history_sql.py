"""Reference DuckDB SQL for :mod:`meteo_spark.streaming.hourly_history`, run against the input tables."""

from meteo_spark.sources.messages_sql import READINGS

STREAM_HOURLY_HISTORY = f"""
WITH {READINGS},
archive AS (
    SELECT city, date_trunc('hour', time) AS hour_start, 'archive' AS origin, count(*) AS n_rows,
           avg(temperature_2m_c) AS temperature_2m_c, avg(wind_speed_10m_kmh) AS wind_speed_10m_kmh,
           avg(precipitation_mm) AS precipitation_mm
    FROM observations WHERE time IS NOT NULL GROUP BY ALL
),
live AS (
    SELECT city, date_trunc('hour', event_time) AS hour_start, 'live', count(*),
           avg(temp_c), avg(wind_kph), avg(precip_mm)
    FROM located JOIN cities USING (location_name) GROUP BY ALL
)
FROM archive UNION ALL FROM live ANTI JOIN archive USING (city, hour_start)"""
