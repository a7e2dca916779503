"""DuckDB reference queries for :mod:`meteo_spark.climate.temperature`, run against the input tables."""

TEMPERATURES = """
temperatures AS (
    SELECT city, time, temperature_2m_c AS value FROM observations WHERE time IS NOT NULL AND value IS NOT NULL
),
days AS (
    SELECT city, time::DATE AS obs_date, min(value) AS lowest, avg(value) AS mean, max(value) AS highest
    FROM temperatures GROUP BY ALL
),
months AS (
    SELECT city, year(time)::INT AS year, month(time)::INT AS month, avg(value) AS avg_temperature
    FROM temperatures GROUP BY ALL
)"""

HOURLY_NORMALS = f"""
WITH {TEMPERATURES}
SELECT city, month(time)::INT AS month, hour(time)::INT AS hour, count(*) AS n_rows,
       count(DISTINCT year(time)) AS n_years, avg(value) AS normal_temperature,
       round(stddev_samp(value), 9) AS stddev_temperature
FROM temperatures GROUP BY ALL"""

MONTHLY_ANOMALIES = f"""
WITH {TEMPERATURES}
SELECT *, avg(avg_temperature) OVER all_years AS normal_temperature, count(*) OVER all_years AS n_years,
       round(avg_temperature - normal_temperature, 9) AS anomaly
FROM months WINDOW all_years AS (PARTITION BY city, month)"""

WARMING_TREND = f"""
WITH {TEMPERATURES},
centred AS (
    SELECT *, year - avg(year) OVER all_years AS x, avg_temperature - avg(avg_temperature) OVER all_years AS y
    FROM months WINDOW all_years AS (PARTITION BY city, month)
)
SELECT city, count(*) AS n_months, min(year) AS first_year, max(year) AS last_year,
       round(10 * sum(x * y) / nullif(sum(x * x), 0), 9) AS trend_c_per_decade
FROM centred GROUP BY ALL"""

HEAT_WAVES = f"""
WITH {TEMPERATURES},
hot AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY city ORDER BY obs_date))::INT AS run
    FROM days WHERE highest >= 30
)
SELECT city, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS n_days,
       max(highest) AS peak_temperature
FROM hot GROUP BY city, run HAVING n_days >= 3"""

RECORD_HIGHS = f"""
WITH {TEMPERATURES}
SELECT days.city, days.obs_date AS record_date, days.highest AS max_temperature, max(past.highest) AS previous_record,
       first(year(past.obs_date) ORDER BY past.highest DESC, past.obs_date)::INT AS previous_year
FROM days JOIN days past ON past.city = days.city AND past.obs_date < days.obs_date
    AND strftime(past.obs_date, '%m-%d') = strftime(days.obs_date, '%m-%d')
GROUP BY ALL HAVING max_temperature > previous_record"""

DEGREE_DAYS = f"""
WITH {TEMPERATURES},
demand AS (
    SELECT city, obs_date, (lowest + highest) / 2 AS mid_temperature,
           round(greatest(18 - mid_temperature, 0), 6) AS heating_degrees,
           round(greatest(mid_temperature - 18, 0), 6) AS cooling_degrees
    FROM days
)
SELECT *, sum(heating_degrees) OVER so_far AS heating_to_date, sum(cooling_degrees) OVER so_far AS cooling_to_date
FROM demand WINDOW so_far AS (PARTITION BY city, year(obs_date) ORDER BY obs_date)"""

FROST_FREE_SEASON = f"""
WITH {TEMPERATURES}
SELECT city, year(obs_date)::INT AS year, count(*) FILTER (lowest < 0) AS frost_days,
       max(obs_date) FILTER (lowest < 0 AND month(obs_date) < 7) AS last_spring_frost,
       min(obs_date) FILTER (lowest < 0 AND month(obs_date) >= 7) AS first_autumn_frost,
       (first_autumn_frost - last_spring_frost - 1)::INT AS frost_free_days
FROM days GROUP BY 1, 2"""
