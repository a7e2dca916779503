"""DuckDB reference queries over the input tables for the loads in :mod:`meteo_spark.plans.history`."""

from meteo_spark.sources.csv_files_sql import DELIVERED

INVENTORY_AGGREGATES = "count(*) AS n_rows, min(time) AS first_time, max(time) AS last_time, avg(temperature_2m_c) AS avg_temperature"

APPENDED = f"""{DELIVERED},
history AS (
    SELECT *, 'kept' AS origin FROM observations
    UNION ALL BY NAME
    SELECT *, 'appended' AS origin FROM delivered
)"""

LOAD_CITY_FILES = (
    f"WITH {DELIVERED} SELECT * EXCLUDE (file_id, line_no, delivered_at) FROM delivered"
)

HISTORY_INVENTORY = f"SELECT city, year(time)::INT AS year, {INVENTORY_AGGREGATES} FROM observations GROUP BY ALL"

APPEND_DELIVERY = f"WITH {APPENDED} SELECT city, origin, {INVENTORY_AGGREGATES} FROM history GROUP BY ALL"

RELOAD_CITIES = f"""
WITH {APPENDED}
SELECT city, origin = 'appended' AS replaced, {INVENTORY_AGGREGATES}
FROM history
WHERE origin = 'appended' OR city NOT IN (SELECT city FROM delivered)
GROUP BY ALL"""

LATEST_DELIVERED = f"""{DELIVERED},
winners AS (
    SELECT * FROM delivered WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
)"""

UPSERT_OBSERVATIONS = f"""
WITH {LATEST_DELIVERED}
SELECT city, time, temperature_2m_c, precipitation_mm, wind_speed_10m_kmh, 'kept' AS origin
FROM observations ANTI JOIN winners USING (city, time)
UNION ALL
SELECT city, time, temperature_2m_c, precipitation_mm, wind_speed_10m_kmh, 'replaced'
FROM winners SEMI JOIN observations USING (city, time)
UNION ALL
SELECT city, time, temperature_2m_c, precipitation_mm, wind_speed_10m_kmh, 'inserted'
FROM winners ANTI JOIN observations USING (city, time)"""
