"""Reference DuckDB SQL for :mod:`meteo_spark.streaming.row_tables`, run against the input tables."""

from meteo_spark.sources.messages_sql import READING_LIST, READINGS

STREAM_RAW = f"WITH {READINGS} SELECT {READING_LIST} FROM readings"

STREAM_PROCESSED = (
    f"SELECT * EXCLUDE (condition_icon, condition_code) FROM ({STREAM_RAW})"
)

STREAM_MESSAGE_ARCHIVE = """
SELECT shard_id, count(*) AS n_messages, min(message_offset) AS first_offset, max(message_offset) AS last_offset,
       sum(octet_length(message_value))::BIGINT AS value_bytes
FROM topic_messages GROUP BY ALL"""

STREAM_MESSAGE_QUARANTINE = f"""
WITH {READINGS}
SELECT shard_id, message_offset, message_key,
       CASE WHEN coalesce(octet_length(message_value), 0) = 0 THEN 'empty'
            WHEN document IS NULL THEN 'not_json'
            WHEN location_name IS NULL THEN 'no_location'
            WHEN event_time IS NULL THEN 'bad_time' END AS reason,
       coalesce(octet_length(message_value), 0) AS value_bytes
FROM readings WHERE reason IS NOT NULL"""

_FROM_DEDUPLICATED = """
FROM located
QUALIFY row_number() OVER (PARTITION BY location_name, event_time ORDER BY arrived_at, shard_id, message_offset) = 1"""

STREAM_DISTINCT_READINGS = f"""
WITH {READINGS}
SELECT location_name, event_time, shard_id, message_offset, temp_c, wind_kph, precip_mm FROM ({_FROM_DEDUPLICATED})"""

STREAM_DAILY_SUMMARY = f"""
WITH {READINGS},
weighted AS (
    SELECT *, precip_mm / count(precip_mm) OVER (PARTITION BY location_name, date_trunc('hour', event_time)) AS share
    FROM ({_FROM_DEDUPLICATED})
)
SELECT location_name, event_time::DATE AS event_date, count(DISTINCT hour(event_time)) AS n_hours,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, max(gust_kph) AS max_gust_kph,
       sum(share) AS precipitation_mm
FROM weighted GROUP BY ALL"""
