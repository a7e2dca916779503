"""Reference DuckDB SQL for :mod:`meteo_spark.streaming.retention`, run against the input tables."""

from meteo_spark.sources.messages_sql import READINGS

ARCHIVE_RAW_READINGS = f"""
WITH {READINGS}
SELECT shard_id, message_offset, arrived_at::DATE AS arrival_date,
       CASE WHEN arrival_date < max(arrived_at::DATE) OVER () THEN 'archive' ELSE 'raw' END AS stored_in,
       location_name, last_updated, temp_c
FROM readings"""
