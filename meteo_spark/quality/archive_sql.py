"""DuckDB reference queries over the input tables for :mod:`meteo_spark.quality.archive`."""

from meteo_spark.operators.periods_sql import hourly_means_cte
from meteo_spark.operators.proximity_sql import NEIGHBOURS
from meteo_spark.schemas import MEASURES

DEDUPLICATE_OBSERVATIONS = f"""
SELECT city, time, count(*) OVER copies AS n_copies, count(DISTINCT observations) OVER copies AS n_versions,
       ({" + ".join(f"({measure} IS NULL)::INT" for measure in MEASURES)}) AS n_missing,
       temperature_2m_c, wind_speed_10m_kmh
FROM observations WHERE time IS NOT NULL WINDOW copies AS (PARTITION BY city, time)
QUALIFY row_number() OVER (copies ORDER BY n_missing, {", ".join(f"{name} NULLS FIRST" for name in MEASURES)}) = 1"""

MEASURE_QUALITY_REPORT = f"""
WITH cells AS (
    SELECT city, unnest({list(MEASURES)}) AS measure, unnest([{", ".join(MEASURES)}]::DOUBLE[]) AS value
    FROM observations
)
SELECT city, measure, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (
           CASE WHEN ends_with(measure, '_percent') THEN value NOT BETWEEN 0 AND 100
                WHEN starts_with(measure, 'wind_direction') THEN value NOT BETWEEN 0 AND 360
                WHEN regexp_matches(measure, '^soil_moisture|^is_day$') THEN value NOT BETWEEN 0 AND 1
                WHEN measure = 'sunshine_duration_s' THEN value NOT BETWEEN 0 AND 3600
                WHEN regexp_matches(measure, '_(mm|cm|kmh)$|^snow_depth_m$') THEN value < 0 END
       ) AS n_out_of_range,
       min(value) AS min_value, max(value) AS max_value
FROM cells GROUP BY ALL"""

COVERAGE_GAPS = """
WITH covered AS (SELECT DISTINCT city, date_trunc('hour', time) AS hour_start FROM observations WHERE time IS NOT NULL)
SELECT city, hour_start + INTERVAL 1 HOUR AS gap_start,
       lead(hour_start) OVER (PARTITION BY city ORDER BY hour_start) AS gap_end,
       date_diff('hour', gap_start, gap_end) AS missing_hours
FROM covered QUALIFY missing_hours > 0"""

FILL_TEMPERATURE_GAPS = f"""
WITH {hourly_means_cte("temperature_2m_c")},
steps AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER series) AS step, lead(value) OVER series AS next_value
    FROM hours WINDOW series AS (PARTITION BY city ORDER BY hour_start)
)
SELECT city, hour_start, value AS temperature_c, false AS filled FROM hours
UNION ALL
SELECT city, hour_start + to_hours(ahead), value + (next_value - value) * ahead / step, true
FROM (SELECT *, unnest(range(1, step)) AS ahead FROM steps WHERE step <= 7)"""

NEIGHBOUR_TEMPERATURE_CHECK = f"""
WITH {hourly_means_cte("temperature_2m_c")}, {NEIGHBOURS}
SELECT own.city, own.hour_start, own.value AS temperature_c, median(other.value) AS neighbour_median_c,
       count(*) AS n_neighbours
FROM hours own JOIN neighbours USING (city)
    JOIN hours other ON other.city = neighbour AND other.hour_start = own.hour_start
GROUP BY ALL HAVING n_neighbours >= 3 AND round(abs(temperature_c - neighbour_median_c), 6) > 10"""
