"""DuckDB reference queries for :mod:`meteo_spark.climate.precipitation`, run against the input tables."""

from meteo_spark.operators.periods_sql import hourly_means_cte
from meteo_spark.operators.proximity_sql import NEIGHBOURS

_DAILY_TOTALS_CTE = f"""{hourly_means_cte("precipitation_mm")},
days AS (SELECT city, hour_start::DATE AS obs_date, round(sum(value), 6) AS day_total_mm FROM hours GROUP BY ALL)"""

YEARLY_RAIN_AND_CLOUD = """
WITH hours AS (
    SELECT city, date_trunc('hour', time) AS hour_start,
           avg(precipitation_mm) AS rain, avg(cloud_cover_percent) AS cloud
    FROM observations WHERE time IS NOT NULL GROUP BY ALL
),
days AS (SELECT city, hour_start::DATE AS obs_date, sum(rain) AS rain, avg(cloud) AS cloud FROM hours GROUP BY ALL)
SELECT city, year(obs_date)::INT AS year, count(*) AS n_days, count(*) FILTER (round(cloud, 6) > 50) AS cloudy_days,
       sum(rain) AS total_precipitation_mm
FROM days GROUP BY ALL"""

LONGEST_DRY_SPELL = f"""
WITH {_DAILY_TOTALS_CTE},
dry AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY city ORDER BY obs_date))::INT AS run
    FROM days WHERE day_total_mm < 1
),
spells AS (
    SELECT city, year(obs_date)::INT AS year, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS n_days
    FROM dry GROUP BY 1, 2, run
)
FROM spells QUALIFY row_number() OVER (PARTITION BY city, year ORDER BY n_days DESC, start_date) = 1"""

HEAVIEST_24H_PRECIPITATION = f"""
WITH {hourly_means_cte("precipitation_mm")},
spans AS (
    SELECT city, year(hour_start)::INT AS year, hour_start AS last_hour,
           sum(value) OVER span AS total_mm, count(*) OVER span AS n_hours
    FROM hours WINDOW span AS (PARTITION BY city ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING)
)
FROM spans QUALIFY row_number() OVER (PARTITION BY city, year ORDER BY round(total_mm, 6) DESC, last_hour) = 1"""

STORM_SYSTEMS = f"""
WITH RECURSIVE {_DAILY_TOTALS_CTE}, {NEIGHBOURS},
heavy AS (SELECT *, row_number() OVER (ORDER BY obs_date, city) AS member FROM days WHERE day_total_mm >= 10),
links AS (
    SELECT a.member, b.member AS other FROM heavy a JOIN heavy b ON b.obs_date BETWEEN a.obs_date - 1 AND a.obs_date + 1
    WHERE a.city = b.city OR EXISTS (FROM neighbours WHERE city = a.city AND neighbour = b.city)
),
reached AS (
    SELECT member, member AS other FROM heavy
    UNION
    SELECT reached.member, links.other FROM reached JOIN links ON links.member = reached.other
),
storms AS (SELECT member, min(other) AS first_member, count(*) AS storm_size FROM reached GROUP BY ALL)
SELECT heavy.* EXCLUDE member, origin.obs_date AS storm_date, origin.city AS storm_city, storm_size
FROM heavy JOIN storms USING (member) JOIN heavy origin ON origin.member = first_member"""

WINTER_SEASON_RANKING = """
WITH winters AS (
    SELECT city, year(time + INTERVAL 1 MONTH)::INT AS winter_year, count(DISTINCT time::DATE) AS n_days,
           sum(snowfall_cm) AS total_snowfall, max(snow_depth_m) AS max_snow_depth,
           avg(temperature_2m_c) AS avg_temperature
    FROM observations WHERE month(time) % 12 < 3 GROUP BY ALL
)
SELECT *, (rank() OVER by_total)::INT AS snowfall_rank FROM winters
WINDOW by_total AS (PARTITION BY winter_year ORDER BY round(total_snowfall, 6) DESC NULLS LAST)"""
