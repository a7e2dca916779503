"""DuckDB reference queries over the input tables for :mod:`meteo_spark.climate.wind`."""

from meteo_spark.functions.compass import COMPASS_POINTS
from meteo_spark.functions.compass_sql import cardinal

_CARDINAL_DIRECTION_CTE = f"labelled AS (SELECT *, {cardinal('wind_direction_10m')} AS cardinal_direction FROM observations)"

DAILY_PREVAILING_WIND = f"""
WITH {_CARDINAL_DIRECTION_CTE},
counted AS (
    SELECT city, strftime(time, '%Y-%m-%d') AS day, cardinal_direction, count(*) AS n, avg(wind_speed_10m_kmh) AS speed
    FROM labelled WHERE time IS NOT NULL AND cardinal_direction <> 'Unknown' GROUP BY ALL
)
SELECT city, day, cardinal_direction, n / sum(n) OVER (PARTITION BY city, day) AS direction_share,
       speed AS avg_wind_speed_10m_kmh
FROM counted
QUALIFY row_number() OVER (
    PARTITION BY city, day ORDER BY n DESC, list_position({list(COMPASS_POINTS)}, cardinal_direction)
) = 1"""

WIND_ROSE = f"""
WITH {_CARDINAL_DIRECTION_CTE},
petals AS (
    SELECT city, cardinal_direction, (10 * floor(wind_speed_10m_kmh / 10))::INT AS speed_from_kmh, count(*) AS n_rows
    FROM labelled WHERE wind_speed_10m_kmh >= 0 GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY city) AS share FROM petals"""

WIND_AND_SOLAR_RESOURCE = """
SELECT city, month(time)::INT AS month, count(*) AS n_rows,
       avg(0.5 * 1.225 * (wind_speed_100m_kmh / 3.6) ^ 3) AS wind_power_w_m2,
       avg(shortwave_radiation) * 24 / 1000 AS solar_kwh_m2_day,
       count(*) FILTER (wind_speed_100m_kmh < 10 AND shortwave_radiation < 50) / count(*) AS lull_share
FROM observations WHERE time IS NOT NULL AND wind_speed_100m_kmh >= 0 AND shortwave_radiation >= 0 GROUP BY ALL"""
