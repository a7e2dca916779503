"""DuckDB reference queries for :mod:`meteo_spark.climate.grid`, run against the input tables."""

DAILY_TEMPERATURE_GRID = """
WITH days AS MATERIALIZED (
    SELECT city, time::DATE AS obs_date, avg(temperature_2m_c) AS mean
    FROM observations WHERE time IS NOT NULL AND temperature_2m_c IS NOT NULL GROUP BY ALL
),
reached AS MATERIALIZED (
    SELECT city, grid_lat, grid_lon,
           2 * 6371 * asin(least(1, sqrt(sin(radians(grid_lat - lat) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(grid_lat)) * sin(radians(grid_lon - lon) / 2) ^ 2))) AS km
    FROM (FROM cities WHERE city IN (SELECT city FROM days) AND lat IS NOT NULL AND lon IS NOT NULL),
         (SELECT range / 2 AS grid_lat FROM range(-180, 181)), (SELECT range / 2 AS grid_lon FROM range(-360, 360))
    WHERE abs(grid_lat - lat) < 1 AND km <= 100
)
SELECT obs_date, grid_lat, grid_lon, count(*) AS n_cities,
       round(sum(mean / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2), 9) AS temperature_c
FROM days JOIN reached USING (city) GROUP BY ALL"""
