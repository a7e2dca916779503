"""DuckDB reference queries that compute the expected results of :mod:`meteo_spark.plans.build`."""

from meteo_spark.plans.history_sql import APPENDED
from meteo_spark.plans.summaries_sql import cloudy_season_of

BUILD_WAREHOUSE = f"""
WITH {APPENDED},
season AS ({cloudy_season_of("history")}),
years AS (
    SELECT city, year(time)::INT AS year, count(*) AS n_rows,
           avg(temperature_2m_c) FILTER (month(time) % 12 < 3) AS winter_avg_temperature,
           greatest(count(DISTINCT time::DATE), 1) AS wind_days, max(day_wind) AS max_daily_wind_kmh
    FROM (SELECT *, avg(wind_speed_10m_kmh) OVER (PARTITION BY city, time::DATE) AS day_wind FROM history)
    GROUP BY ALL
)
SELECT years.*, cloudy_days, total_precipitation_mm
FROM years JOIN season ON season.city = years.city AND season.year IS NOT DISTINCT FROM years.year"""

REFRESH_WAREHOUSE = BUILD_WAREHOUSE
