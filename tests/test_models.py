"""Validate approximations and models against exact results, injected anomalies and held-out data."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when, year

from meteo_spark.climate.covariation import run_temperature_patterns
from meteo_spark.climate.temperature import run_approx_temperature_percentiles
from meteo_spark.climate.temperature_sql import TEMPERATURES
from meteo_spark.models import (
    breaks,
    day_types,
    felt_temperature,
    forecasts,
    outliers,
    wind_distribution,
)
from meteo_spark.quality.feed import (
    FEED_SUMMARIES,
    feed_coverage,
    run_approx_feed_coverage,
    store_feed_summaries,
)
from meteo_spark.sources.datasets import read_cities, read_observations
from meteo_spark.sources.messages_sql import READINGS
from meteo_spark.streaming.scoring import run_stream_temperature_nowcast
from meteo_spark.streaming.windows import run_stream_gust_percentiles
from tests.tables import (
    assert_same_rows,
    at,
    city,
    make_df,
    hours_from,
    messages,
    observation,
    reading,
    run_sql,
    read_rows,
    collect_tuples,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def rmse(errors):
    return math.sqrt((errors**2).mean())


def assert_percentiles(rows, groups, quantiles):
    """Check each row's trailing count and percentile estimates, allowing a 1% rank error."""
    values_by_key = {tuple(key): sorted_values for *key, sorted_values in groups}
    assert len(rows) == len(values_by_key)
    for row in rows:
        *key, n = row[: -len(quantiles)]
        sorted_values = values_by_key[tuple(key)]
        assert n == len(sorted_values)
        for quantile, estimate in zip(quantiles, row[-len(quantiles) :], strict=True):
            lo_rank = max(math.floor((quantile - 0.01) * n), 1)
            hi_rank = min(math.ceil((quantile + 0.01) * n) + 1, n)
            assert sorted_values[lo_rank - 1] <= estimate <= sorted_values[hi_rank - 1]


def test_temperature_percentiles(spark, data_dir):
    groups = """SELECT city, month(time), list_sort(list(temperature_2m_c)) FROM observations
                WHERE time IS NOT NULL AND temperature_2m_c IS NOT NULL GROUP BY ALL"""
    rows = run_approx_temperature_percentiles(spark, data_dir).collect()
    assert_percentiles(rows, run_sql(data_dir, groups).fetchall(), [0.05, 0.5, 0.95])


def test_gust_percentiles(spark, data_dir):
    groups = f"""WITH {READINGS} SELECT country, region, date_trunc('hour', event_time), list_sort(list(gust_kph))
                 FROM timed WHERE gust_kph IS NOT NULL GROUP BY ALL"""
    rows = run_stream_gust_percentiles(spark, data_dir).collect()
    assert_percentiles(rows, run_sql(data_dir, groups).fetchall(), [0.5, 0.95])


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_feed_coverage(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    query = f"""WITH {READINGS}
                SELECT event_time::DATE, count(*), count(DISTINCT location_name),
                       count(DISTINCT (location_name, event_time))
                FROM located GROUP BY ROLLUP (1)"""
    expected = {date: counts for date, *counts in run_sql(input_dir, query).fetchall()}
    actual = {
        date: counts
        for date, *counts in run_approx_feed_coverage(spark, input_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for date, (n_messages, *estimates) in actual.items():
        assert n_messages == expected[date][0]
        assert estimates == pytest.approx(expected[date][1:], rel=0.03)


def test_temperature_patterns_match_numpy_svd(spark, data_dir):
    query = """SELECT city, time::DATE AS day, avg(temperature_2m_c) AS mean FROM observations
               WHERE time IS NOT NULL AND temperature_2m_c IS NOT NULL GROUP BY ALL"""
    days = (
        run_sql(data_dir, query).df().pivot(index="day", columns="city", values="mean")
    )
    _, singular, vectors = np.linalg.svd(
        (days - days.groupby(days.index.month).transform("mean")).fillna(0)
    )
    actual = run_temperature_patterns(spark, data_dir).toPandas().sort_values("city")
    assert sorted(set(actual.pattern_no)) == [1, 2, 3]
    for pattern_no, pattern in actual.groupby("pattern_no"):
        vector = vectors[pattern_no - 1] * np.sign(
            vectors[pattern_no - 1] @ pattern.loading
        )
        assert list(pattern.loading) == pytest.approx(vector, abs=1e-6)
        assert pattern.variance_share.to_numpy() == pytest.approx(
            singular[pattern_no - 1] ** 2 / (singular**2).sum()
        )


def fit_weibull_by_bisection(speeds):
    if len(set(speeds)) < 2:
        return None, None
    scaled = np.array(speeds) / max(speeds)
    low = 1e-3
    high = 1e6
    for _ in range(200):
        shape = math.sqrt(low * high)
        too_high = (
            np.average(np.log(scaled), weights=scaled**shape) - 1 / shape
            > np.log(scaled).mean()
        )
        low, high = (low, shape) if too_high else (shape, high)
    return shape, max(speeds) * (scaled**shape).mean() ** (1 / shape)


def test_weibull_fit_matches_bisection(spark, data_dir):
    query = "SELECT city, list(wind_speed_100m_kmh) FROM observations WHERE wind_speed_100m_kmh > 0 GROUP BY ALL"
    expected = [
        (code, len(vals), *fit_weibull_by_bisection(vals))
        for code, vals in run_sql(data_dir, query).fetchall()
    ]
    assert_same_rows(
        wind_distribution.run_weibull_wind_fit(spark, data_dir).collect(), expected
    )


def test_weibull_fit_handles_stuck_sensors_and_outliers(spark):
    speeds = {
        "stuck": [7.5] * 5,
        "nearly stuck": [30.0] * 200 + [30.1],
        "one calm": [30.0] * 200 + [0.1],
        "one gale": [1.0, 2.0] * 100 + [9999.0],
        "two": [1e-3, 1e3],
    }
    rows = [
        observation(code, None, wind_speed_100m_kmh=speed)
        for code, vals in speeds.items()
        for speed in vals
    ]
    fits = wind_distribution.weibull_wind_fit(make_df(spark, "observations", rows))
    assert_same_rows(
        fits.collect(),
        [
            (code, len(vals), *fit_weibull_by_bisection(vals))
            for code, vals in speeds.items()
        ],
    )


def test_apparent_temperature_model_matches_numpy_lstsq(spark, data_dir):
    columns = "city, apparent_temperature_c, temperature_2m_c, relative_humidity_2m_percent, wind_speed_10m_kmh"
    expected = []
    for code, rows in (
        run_sql(data_dir, f"SELECT {columns} FROM observations")
        .df()
        .dropna()
        .groupby("city")
    ):
        target, *features = rows.drop(columns="city").to_numpy(float).T
        design = np.column_stack([np.ones(len(rows)), *features])
        coefs, _, rank, _ = np.linalg.lstsq(design, target)
        expected.append(
            (
                code,
                len(rows),
                *([*coefs, rmse(design @ coefs - target)] if rank == 4 else [None] * 5),
            )
        )
    assert_same_rows(
        felt_temperature.run_apparent_temperature_model(spark, data_dir).collect(),
        expected,
    )


def test_day_types_are_compact_clusters_ordered_by_temperature(spark, sample_dir):
    days = day_types.run_weather_day_types(spark, sample_dir).toPandas()
    means = days.filter(like="avg_")
    points = (means - means.mean()) / means.std(ddof=0)
    centroids = points.groupby(days.day_type).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == list(range(6))
        and centroids.avg_temperature.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == days.day_type).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(days)), days.day_type].sum()
        <= 0.4 * points.size
    )


def test_identical_days_get_same_day_type(spark):
    weather = dict(
        temperature_2m_c=0.1,
        relative_humidity_2m_percent=1,
        cloud_cover_percent=1,
        wind_speed_10m_kmh=1.0,
    )
    rows = [
        observation("AA", day, **weather) for day in hours_from("2000-01-01", 3, 24)
    ]
    clustered = day_types.weather_day_types(
        make_df(spark, "observations", [*rows, observation("BB", "2000-01-01")])
    )
    assert [row.day_type for row in clustered.collect()] == [0] * 3


def test_temperature_forecast_beats_persistence_baseline(spark, large_dir):
    preds = forecasts.run_forecast_next_day_temperature(spark, large_dir).toPandas()
    assert rmse(preds.forecast_c - preds.actual_c) < 0.85 * rmse(
        preds.previous_c - preds.actual_c
    )


def test_rain_forecast_beats_base_rate(spark, large_dir):
    preds = forecasts.run_forecast_next_hour_rain(spark, large_dir).toPandas()
    assert preds.wet_probability.between(0, 1).all()
    assert (
        (preds.wet_probability - preds.is_wet) ** 2
    ).mean() < 0.5 * preds.is_wet.var()


def test_forecasts_cover_every_period_with_observed_previous_period(spark, data_dir):
    days = """WITH days AS (SELECT city, time::DATE AS day, avg(temperature_2m_c) AS mean FROM observations
                            WHERE temperature_2m_c IS NOT NULL GROUP BY ALL)
              SELECT b.city, b.day, a.mean, b.mean FROM days a JOIN days b ON a.city = b.city AND a.day + 1 = b.day
              WHERE year(b.day) >= 2015"""
    hours = """WITH hours AS (SELECT city, date_trunc('hour', time) AS hour, max(precipitation_mm) > 0 AS wet
                              FROM observations WHERE precipitation_mm IS NOT NULL GROUP BY ALL)
               SELECT b.* FROM hours a JOIN hours b ON a.city = b.city AND a.hour + INTERVAL 1 HOUR = b.hour
               WHERE year(b.hour) >= 2015"""
    jobs = {
        forecasts.run_forecast_next_day_temperature: days,
        forecasts.run_forecast_next_hour_rain: hours,
    }
    for job, query in jobs.items():
        rows = job(spark, data_dir).collect()
        assert all(math.isfinite(row[-1]) for row in rows)
        assert_same_rows(
            [row[:-1] for row in rows], run_sql(data_dir, query).fetchall()
        )


@pytest.mark.parametrize(
    "forecast",
    [forecasts.forecast_next_day_temperature, forecasts.forecast_next_hour_rain],
)
def test_forecasts_have_no_target_or_future_leakage(spark, sample_dir, forecast):
    observations = read_observations(spark, sample_dir)
    original = forecast(observations).collect()
    cutoff = sorted(row[1] for row in original)[len(original) // 2]
    shift = when(col("time") >= lit(str(cutoff)).cast("timestamp_ntz"), 9).otherwise(0)
    measures = ("temperature_2m_c", "precipitation_mm", "cloud_cover_percent")
    perturbed = forecast(
        observations.withColumns({name: col(name) + shift for name in measures})
    ).collect()
    assert_same_rows(
        *(
            [(*row[:2], row[-1]) for row in rows if row[1] <= cutoff]
            for rows in (perturbed, original)
        )
    )


def test_nowcast_beats_persistence_baseline(spark, large_dir):
    rows = run_stream_temperature_nowcast(spark, large_dir).toPandas()
    assert len(rows) == len(
        run_sql(
            large_dir, f"WITH {READINGS} SELECT 1 FROM located WHERE temp_c IS NOT NULL"
        )
    )
    assert np.isfinite(rows.forecast_c).all()
    outcomes = (
        rows.groupby(["location_name", rows.event_time - pd.Timedelta(hours=1)])
        .temp_c.mean()
        .rename("outcome")
    )
    preds = rows.join(outcomes, on=["location_name", "event_time"], how="inner")
    assert rmse(preds.forecast_c - preds.outcome) < 0.9 * rmse(
        preds.temp_c - preds.outcome
    )


def test_nowcast_covers_all_valid_readings_and_ignores_history_from_feed_start(
    spark, awkward_dir, tmp_path
):
    query = f"""WITH {READINGS}
                 SELECT shard_id, message_offset, location_name, event_time, temp_c
                 FROM located WHERE temp_c IS NOT NULL"""
    rows = run_stream_temperature_nowcast(spark, awkward_dir).collect()
    assert_same_rows([row[:-1] for row in rows], run_sql(awkward_dir, query).fetchall())

    feed_start = min(row.event_time for row in rows)
    earlier = [
        row
        for row in read_rows(awkward_dir, "observations")
        if row["time"] and row["time"] < feed_start
    ]
    trimmed_dir = write_tables(
        tmp_path,
        observations=earlier,
        topic_messages=read_rows(awkward_dir, "topic_messages"),
    )
    assert_same_rows(run_stream_temperature_nowcast(spark, trimmed_dir).collect(), rows)


def test_day_types_and_outlier_scores_cover_edge_case_rows(spark, awkward_dir):
    days = """FROM (SELECT city, time::DATE, avg(temperature_2m_c), avg(relative_humidity_2m_percent),
                           avg(cloud_cover_percent), avg(wind_speed_10m_kmh) FROM observations GROUP BY ALL)
              WHERE COLUMNS(*) IS NOT NULL"""
    clustered = day_types.run_weather_day_types(spark, awkward_dir).collect()
    assert_same_rows(
        [row[:-1] for row in clustered], run_sql(awkward_dir, days).fetchall()
    )
    assert {row.day_type for row in clustered} == set(range(6))

    scored = outliers.run_unusual_observations(spark, awkward_dir).collect()
    expected_keys = run_sql(
        awkward_dir, "SELECT city, time FROM observations"
    ).fetchall()
    assert_same_rows([row[:2] for row in scored], expected_keys)
    assert all(
        row.score is None if row.city == "NN" else math.isfinite(row.score)
        for row in scored
    )


@pytest.mark.parametrize("rows_per_part", [4, 20_000])
def test_flags_value_inconsistent_with_correlated_measures(spark, rows_per_part):
    rng = random.Random(2)
    correlated = ("temperature_2m_c", "dew_point_2m_c", "apparent_temperature_c")

    def make_row(code, time, *values, **extra_measures):
        return observation(
            code, time, **dict(zip(correlated, values, strict=True)), **extra_measures
        )

    rows = [
        make_row(
            code,
            hour,
            *(base_temp + rng.gauss(0, 0.3) for _ in correlated),
            wind_direction_10m=rng.randrange(360),
        )
        for code in ("AA", "BB")
        for hour, base_temp in (
            (hour, rng.uniform(10, 30)) for hour in hours_from("2000-07-01", 600)
        )
    ]
    rows += [
        make_row("AA", "2001-07-01", 27.0, 13.0, 13.0),
        make_row("AA", "2001-07-02", 27.0, None, 27.0),
        make_row("AA", "2001-07-03", 20.0, 20.0, 20.0, wind_direction_10m=999),
        make_row("AA", None, None, None, None),
    ]
    observations = make_df(spark, "observations", rows)
    scored = outliers.unusual_observations(observations, rows_per_part=rows_per_part)
    assert (
        scored._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
    )
    scores = scored.collect()
    assert len(scores) == len(rows)
    flagged = [row for row in scores if row.is_unusual]
    assert {
        (row.time, row.suspect_measure, row.suspect_value, row.n_impossible)
        for row in flagged
    } == {
        (at("2001-07-01"), "temperature_2m_c", 27, 0),
        (at("2001-07-03"), "wind_direction_10m", 999, 1),
    }
    assert [(row.season, row.score) for row in scores if row.time is None] == [
        ("unknown", None)
    ]


def test_scores_are_mahalanobis_distances(spark):
    values = np.random.default_rng(4).normal(size=(200, 3)) @ [
        [3, 2, 0],
        [0, 1, 1],
        [0, 0, 5],
    ] + [10, 5, 1000]
    measures = ("temperature_2m_c", "dew_point_2m_c", "pressure_msl_hpa")
    rows = [
        observation("AA", hour, **dict(zip(measures, map(float, row), strict=True)))
        for hour, row in zip(hours_from("2000-07-01", 200), values, strict=True)
    ]
    z = (values - values.mean(axis=0)) / values.std(axis=0)
    expected = np.sqrt(
        (z @ np.linalg.inv(np.corrcoef(z.T) + 0.01 * np.eye(3)) * z).mean(axis=1)
    )
    scored = (
        outliers.unusual_observations(make_df(spark, "observations", rows))
        .orderBy("time")
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx(expected)


def test_detects_and_corrects_station_relocation_without_adjusting_neighbours(spark):
    rng = random.Random(6)
    codes = ["AA", "BB", "CC", "DD", "EE", "far"]
    rows = []
    for day in (at("2000-01-01") + timedelta(days=step) for step in range(0, 3650, 5)):
        base_temp = (
            10
            - 12 * math.cos(day.month / 6 * math.pi)
            + rng.gauss(0, 3)
            + 0.1 * (day.year - 2000)
        )
        relocation_shift = 2.0 * (day >= at("2003-04-01")) - 1.2 * (
            day >= at("2007-01-01")
        )
        for code in codes:
            shift = relocation_shift if code in ("AA", "far") else 0
            rows.append(
                observation(
                    code, day, temperature_2m_c=base_temp + shift + rng.gauss(0, 0.3)
                )
            )
    cities = [
        city(code, 45 + index / 10, 20.0) for index, code in enumerate(codes[:-1])
    ] + [city("far", 0.0, 0.0)]
    series = breaks.series_break_detection(
        make_df(spark, "observations", rows), make_df(spark, "cities", cities)
    )

    detected = collect_tuples(
        series.where("break_shift_c IS NOT NULL").select(
            "city", "year", "month", "break_shift_c"
        )
    )
    assert detected == [
        ("AA", 2003, 4, pytest.approx(2, abs=0.15)),
        ("AA", 2007, 1, pytest.approx(-1.2, abs=0.15)),
    ]
    assert series.where(
        "adjustment_c <> 0 AND (city <> 'AA' OR year >= 2007)"
    ).isEmpty()
    trends = {row.city: row for row in breaks.corrected_warming_trend(series).collect()}
    assert trends["AA"].corrected_c_per_decade == pytest.approx(
        trends["BB"].measured_c_per_decade, abs=0.25
    )
    assert trends["AA"].measured_c_per_decade > trends["BB"].measured_c_per_decade + 0.8


def test_corrected_series_contains_exactly_the_observed_months(spark, data_dir):
    series = breaks.run_series_break_detection(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in series],
        run_sql(data_dir, f"WITH {TEMPERATURES} FROM months").fetchall(),
    )
    assert all(math.isfinite(row.corrected_temperature) for row in series)


def test_scores_every_observation_and_flags_most_spikes(spark, large_dir):
    scored = outliers.run_unusual_observations(spark, large_dir).toPandas()
    assert len(scored) == len(run_sql(large_dir, "FROM observations"))
    assert scored.is_unusual.mean() < 0.01
    spikes_query = "SELECT city, time FROM observations WHERE abs(temperature_2m_c - apparent_temperature_c) > 15"
    assert (
        scored.merge(run_sql(large_dir, spikes_query).df().dropna()).is_unusual.mean()
        > 0.9
    )


def test_detects_date_and_magnitude_of_injected_shift(spark, large_dir):
    shift = when((col("city") == "TR") & (year("time") >= 1999), 1.5).otherwise(0)
    observations = read_observations(spark, large_dir).withColumn(
        "temperature_2m_c", col("temperature_2m_c") + shift
    )
    series = breaks.series_break_detection(observations, read_cities(spark, large_dir))
    detected = series.where("abs(break_shift_c) > 1").select(
        "city", "year", "month", "break_shift_c"
    )
    assert collect_tuples(detected) == [("TR", 1999, 1, pytest.approx(1.5, abs=0.3))]


def test_break_detection_recall_and_false_positives_on_injected_shifts(spark):
    rng = random.Random(9)
    codes = [
        (region, f"{region}-{index}") for region in range(30) for index in range(6)
    ]
    shifts = {
        f"{region}-0": (rng.randrange(12, 60), rng.choice([-2, -1, 1, 2]))
        for region in range(30)
    }
    rows = []
    for month in range(72):
        for day in (
            f"{2000 + month // 12}-{month % 12 + 1:02}-{day}" for day in (10, 20)
        ):
            base_temps = [rng.gauss(10, 3) for _ in range(30)]
            for region, code in codes:
                start_month, shift = shifts.get(code, (0, 0))
                value = (
                    base_temps[region]
                    + shift * (month >= start_month)
                    + rng.gauss(0, 0.3)
                )
                rows.append(observation(code, day, temperature_2m_c=value))
    cities = make_df(
        spark,
        "cities",
        [city(code, rng.random() / 2, 5.0 * region) for region, code in codes],
    )
    series = breaks.series_break_detection(make_df(spark, "observations", rows), cities)
    detected = [
        (row.city, 12 * (row.year - 2000) + row.month - 1)
        for row in series.where("break_shift_c <> 0").collect()
    ]
    true_positives = [
        code
        for code, month in detected
        if code in shifts and abs(month - shifts[code][0]) <= 2
    ]
    assert len(true_positives) >= 0.9 * len(shifts) and len(detected) - len(
        true_positives
    ) <= 0.02 * len(codes)


def test_feed_coverage_merges_same_day_batches_and_ignores_replays(spark, warehouse):
    first = messages(*(reading(name, "2025-01-01 10:00") for name in ("A", "B", "B")))
    late = messages(reading("A", "2025-01-01 11:00"), shard_id=1)
    for batch in (first, late, late):
        store_feed_summaries(warehouse, make_df(spark, "topic_messages", batch))
    assert [
        row[1:] for row in feed_coverage(warehouse.read(FEED_SUMMARIES)).collect()
    ] == [(4, 2, 3)] * 2


def test_forecast_shrinks_predicted_change_for_small_training_set(spark):
    days = hours_from("2014-01-01", 11, step=24) + hours_from("2015-06-01", 2, step=24)
    rows = [
        observation("AA", day, temperature_2m_c=float(index))
        for index, day in enumerate(days)
    ]
    [row] = forecasts.forecast_next_day_temperature(
        make_df(spark, "observations", rows)
    ).collect()
    assert row.forecast_c == pytest.approx(11 + 10 / (10 + 30))
