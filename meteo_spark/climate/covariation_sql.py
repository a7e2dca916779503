"""DuckDB reference queries for :mod:`meteo_spark.climate.covariation`, run against the input tables."""

from meteo_spark.climate.temperature_sql import TEMPERATURES

CITY_TEMPERATURE_CORRELATION = f"""
WITH {TEMPERATURES},
anomalies AS (SELECT *, round(mean - avg(mean) OVER (PARTITION BY city, month(obs_date)), 9) AS anomaly FROM days)
SELECT a.city AS city_a, b.city AS city_b, count(*) AS n_days,
       CASE WHEN min(a.anomaly) < max(a.anomaly) AND min(b.anomaly) < max(b.anomaly)
            THEN corr(a.anomaly, b.anomaly) END AS correlation
FROM anomalies a JOIN anomalies b ON a.obs_date = b.obs_date AND a.city < b.city
GROUP BY ALL HAVING n_days >= 3"""
