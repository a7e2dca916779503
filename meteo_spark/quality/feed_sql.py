"""DuckDB reference queries over the input tables for :mod:`meteo_spark.quality.feed`."""

from meteo_spark.operators.proximity_sql import distance_km
from meteo_spark.sources.messages_sql import READINGS

LATE_READING_AUDIT = f"""
WITH {READINGS},
lags AS (
    SELECT location_name, greatest(date_diff('minute', event_time, max(event_time) OVER earlier), 0) AS minutes
    FROM timed WINDOW earlier AS (
        ORDER BY date_trunc('minute', arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
SELECT location_name, count(*) AS n_readings, count(*) FILTER (minutes > 10) AS n_late,
       count(*) FILTER (minutes >= 70) AS n_lost, max(minutes) AS max_lag_minutes
FROM lags GROUP BY ALL"""

POLL_OUTAGES = """
WITH outcomes AS (SELECT *, status_code = 200 AND response IS NOT NULL AS succeeded FROM api_polls),
placed AS (
    SELECT *, count(*) FILTER (succeeded) OVER polls AS run,
           min(polled_at) FILTER (succeeded)
               OVER (polls ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovered_at
    FROM outcomes WINDOW polls AS (PARTITION BY asked_name ORDER BY polled_at, poll_id)
)
SELECT asked_name, first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id, min(polled_at) AS started_at,
       count(*) AS n_failed, recovered_at
FROM placed WHERE NOT succeeded GROUP BY asked_name, run, recovered_at"""

NEAREST_ARCHIVE_CITY = f"""
WITH {READINGS},
places AS (
    SELECT location_name, lat, lon FROM readings WHERE location_name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_name ORDER BY arrived_at DESC, shard_id DESC, message_offset DESC
    ) = 1
),
candidates AS (FROM cities SEMI JOIN observations USING (city))
SELECT places.*, city,
       CASE WHEN city IS NOT NULL THEN round({distance_km("places", "candidates")}, 3) END AS distance_km
FROM places LEFT JOIN candidates ON candidates.lat IS NOT NULL AND candidates.lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY places.location_name ORDER BY distance_km, city) = 1"""

LIVE_VS_ARCHIVE = f"""
WITH {READINGS},
live AS (SELECT city, event_time, temp_c FROM located JOIN cities USING (location_name) WHERE temp_c IS NOT NULL),
archive AS (
    SELECT city, time, avg(temperature_2m_c) AS value FROM observations WHERE temperature_2m_c IS NOT NULL GROUP BY ALL
),
matched AS (
    SELECT live.city, CASE WHEN time >= event_time - INTERVAL 60 MINUTES THEN temp_c - value END AS difference
    FROM live ASOF LEFT JOIN archive ON live.city = archive.city AND event_time >= time
)
SELECT city, count(*) AS n_readings, count(difference) AS n_matched, round(avg(difference), 9) AS bias_c,
       round(avg(abs(difference)), 9) AS mean_abs_diff_c
FROM matched GROUP BY ALL"""

LOCATION_NAME_VARIANTS = f"""
WITH {READINGS}
SELECT unknown.location_name, city, cities.location_name AS registered_name, count(*) AS n_messages
FROM (FROM readings ANTI JOIN cities USING (location_name)) unknown
    JOIN cities ON lower(nfc_normalize(trim(unknown.location_name))) = lower(nfc_normalize(trim(cities.location_name)))
GROUP BY ALL"""
