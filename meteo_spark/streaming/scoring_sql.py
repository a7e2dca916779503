"""DuckDB reference SQL for the expected output of :mod:`meteo_spark.streaming.scoring`."""

from meteo_spark.sources.messages_sql import READINGS

STREAM_TEMPERATURE_ANOMALY = f"""
WITH {READINGS},
normals AS (
    SELECT city, month(time) AS month, hour(time) AS hour, avg(temperature_2m_c) AS normal_c
    FROM observations GROUP BY ALL
)
SELECT shard_id, message_offset, location_name, event_time, temp_c, cities.city, normal_c,
       round(temp_c - normal_c, 9) AS anomaly_c
FROM located LEFT JOIN cities USING (location_name)
    LEFT JOIN normals ON normals.city = cities.city AND month = month(event_time) AND hour = hour(event_time)
WHERE temp_c IS NOT NULL"""
