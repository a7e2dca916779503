"""Reference DuckDB SQL for :mod:`meteo_spark.streaming.live`, run against the input tables."""

from meteo_spark.streaming.windows_sql import WINDOWED

STREAM_LIVE_TABLES = f"""
WITH {WINDOWED}
SELECT location_name, window_start, window_end, count(*) AS n_raw, count(*) AS n_processed,
       avg(temp_c) AS avg_temp_c, max(wind_kph) AS max_wind_kph, sum(precip_mm) AS total_precip_mm
FROM windowed GROUP BY ALL"""

POLLS_TO_LIVE_TABLES = f"""
WITH topic_messages AS (
    SELECT encode(to_json(response)::VARCHAR) AS message_value, polled_at AS arrived_at
    FROM api_polls WHERE status_code = 200 AND response IS NOT NULL
), {WINDOWED}
SELECT unnest(['raw', 'processed']) AS table_name, location_name, count(*) AS n_rows
FROM readings GROUP BY location_name
UNION ALL
SELECT unnest(['avg_temp', 'max_wind', 'total_prec']), location_name, count(DISTINCT window_start)
FROM windowed GROUP BY location_name"""
