"""DuckDB reference SQL for the expected output of :mod:`meteo_spark.streaming.windows`."""

from meteo_spark.sources.messages_sql import READINGS

WINDOWED = f"""{READINGS},
started AS (
    SELECT location_name, event_time, temp_c, wind_kph, precip_mm,
           time_bucket(INTERVAL 12 HOURS, arrived_at) AS batch_start,
           time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM timed
),
windowed AS (SELECT *, window_start + INTERVAL 1 HOUR AS window_end FROM started)"""


def _window_table(metric: str) -> str:
    return f"WITH {WINDOWED} SELECT location_name, {metric}, window_start, window_end FROM windowed GROUP BY ALL"


STREAM_AVG_TEMP = _window_table("avg(temp_c) AS avg_temp_c")

STREAM_MAX_WIND = _window_table("max(wind_kph) AS max_wind_kph")

STREAM_TOTAL_PRECIP = _window_table("sum(precip_mm) AS total_precip_mm")

STREAM_WINDOW_OVERVIEW = f"""
WITH {WINDOWED}
SELECT location_name, count(*) AS n_readings, avg(temp_c) AS avg_temp_c, max(wind_kph) AS max_wind_kph,
       sum(precip_mm) AS total_precip_mm, window_start, window_end
FROM windowed GROUP BY ALL"""

STREAM_UPDATE_LOG = f"""
WITH {WINDOWED},
batches AS (
    SELECT location_name, window_start, window_end, batch_start,
           count(*) AS n, count(temp_c) AS n_values, sum(temp_c) AS total
    FROM windowed GROUP BY ALL
)
SELECT location_name, window_start, window_end, batch_start, (sum(n) OVER so_far)::BIGINT AS n_readings,
       sum(total) OVER so_far / sum(n_values) OVER so_far AS avg_temp_c, lead(n) OVER so_far IS NULL AS is_latest
FROM batches WINDOW so_far AS (PARTITION BY location_name, window_start ORDER BY batch_start)"""

STREAM_LATE_DATA = f"""
WITH {WINDOWED},
marked AS (
    SELECT *, max(event_time) OVER earlier - INTERVAL 10 MINUTES AS watermark FROM windowed
    WINDOW earlier AS (ORDER BY batch_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 12 HOURS PRECEDING)
)
SELECT location_name, window_start, window_end, count(*) AS n_readings, sum(precip_mm) AS total_precip_mm
FROM marked WHERE watermark IS NULL OR window_end > watermark GROUP BY ALL"""

STREAM_FEED_VOLUME = """
SELECT shard_id, date_trunc('hour', arrived_at) AS hour_start, count(*) AS n_messages
FROM topic_messages GROUP BY ALL"""
