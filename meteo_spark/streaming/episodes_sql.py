"""Reference DuckDB SQL for :mod:`meteo_spark.streaming.episodes`, run against the input tables."""

from meteo_spark.sources.messages_sql import READINGS

STREAM_RAIN_EPISODES = f"""
WITH {READINGS},
wet AS (SELECT location_name, event_time, max(precip_mm) AS peak FROM located WHERE precip_mm > 0 GROUP BY ALL),
paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY location_name ORDER BY event_time) AS pause FROM wet
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY location_name ORDER BY event_time) AS episode
    FROM paused
)
SELECT location_name, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS n_times,
       max(peak) AS peak_precip_mm
FROM numbered GROUP BY location_name, episode"""

STREAM_SILENT_LOCATIONS = f"""
WITH {READINGS},
times AS (SELECT DISTINCT location_name, event_time AS last_seen FROM located)
SELECT *, lead(last_seen) OVER (PARTITION BY location_name ORDER BY last_seen) AS resumed_at,
       date_diff('minute', last_seen, coalesce(resumed_at, max(last_seen) OVER ())) AS silent_minutes
FROM times QUALIFY silent_minutes > 60"""
