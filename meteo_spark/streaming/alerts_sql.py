"""DuckDB reference query that computes the expected output of :mod:`meteo_spark.streaming.alerts`."""

from meteo_spark.sources.messages_sql import READINGS

STREAM_PRESSURE_DROP_ALERTS = f"""
WITH {READINGS}
SELECT later.location_name, later.event_time, round(max(earlier.pressure_mb - later.pressure_mb), 9) AS drop_mb
FROM located later JOIN located earlier ON earlier.location_name = later.location_name
    AND earlier.event_time < later.event_time AND earlier.event_time >= later.event_time - INTERVAL 3 HOURS
GROUP BY ALL HAVING drop_mb >= 4"""
