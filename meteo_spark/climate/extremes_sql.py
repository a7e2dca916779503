"""DuckDB reference queries for :mod:`meteo_spark.climate.extremes`, run against the input tables."""

EXTREME_RETURN_LEVELS = """
WITH maxima AS (
    SELECT city, measure, max(value) AS peak
    FROM (UNPIVOT observations ON temperature_2m_c, precipitation_mm, wind_gusts_10m_kmh INTO NAME measure VALUE value)
    WHERE time IS NOT NULL GROUP BY city, measure, year(time)
)
SELECT city, measure, return_years, count(*) AS n_years, max(peak) AS record_value,
       CASE WHEN count(DISTINCT peak) > 1
            THEN avg(peak) - stddev_samp(peak) * sqrt(6) / pi() * (0.5772156649015329 + ln(-ln(1 - 1 / return_years)))
       END AS return_level
FROM maxima, (VALUES (10), (50), (100)) AS periods (return_years) GROUP BY city, measure, return_years"""
