"""DuckDB reference queries that compute the expected output of :mod:`meteo_spark.streaming.boards`."""

from meteo_spark.sources.messages_sql import READINGS

STREAM_CURRENT_CONDITIONS = f"""
WITH {READINGS}
SELECT location_name, event_time, temp_c, wind_kph, wind_dir, precip_mm, humidity, condition_text FROM located
QUALIFY row_number() OVER (
    PARTITION BY location_name ORDER BY event_time DESC, arrived_at DESC, shard_id DESC, message_offset DESC
) = 1"""

STREAM_WINDIEST_LOCATIONS = f"""
WITH {READINGS},
peaks AS (
    SELECT date_trunc('hour', event_time) AS hour_start, location_name, max(wind_kph) AS max_wind_kph
    FROM located WHERE wind_kph IS NOT NULL GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY hour_start ORDER BY max_wind_kph DESC))::INT AS wind_rank
FROM peaks QUALIFY wind_rank <= 3"""
