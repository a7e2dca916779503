"""Boundary tests for climate and quality jobs, with hand-calculated expected results."""

from datetime import date

import pytest

from meteo_spark.climate import extremes, grid, temperature
from meteo_spark.plans.extracts import run_daily_extremes
from meteo_spark.quality import feed
from tests.tables import city, make_df, messages, observation, reading, collect_tuples


@pytest.fixture
def measured(spark):
    def make_observations(values, code="AA"):
        rows = [
            observation(code, time, temperature_2m_c=float(value))
            for time, value in values.items()
        ]
        return make_df(spark, "observations", rows)

    return make_observations


def test_heat_wave_includes_exactly_30_degrees_and_spans_leap_day(measured):
    days = {
        "2000-02-28": 30,
        "2000-02-29": 31,
        "2000-03-01 23:59": 30,
        "2000-03-02": 29.99,
        "2000-03-03": 35,
    }
    without_leap_day = {"2004-02-27": 30, "2004-02-28": 30, "2004-03-01": 30}
    waves = temperature.heat_waves(measured(days | without_leap_day))
    assert collect_tuples(waves) == [("AA", date(2000, 2, 28), date(2000, 3, 1), 3, 31)]


def test_record_highs_exclude_ties_and_compare_leap_days_separately(measured):
    days = {
        "2000-02-29": 5,
        "2001-02-28": 20,
        "2001-03-01": 20,
        "2004-02-29": 5,
        "2008-02-29": 6,
    }
    assert collect_tuples(temperature.record_highs(measured(days))) == [
        ("AA", date(2008, 2, 29), 6, 5, 2000)
    ]


def test_cumulative_degree_days_reset_on_1_january(measured):
    days = {"1999-12-31 01:00": 10, "1999-12-31 02:00": 11, "1999-12-31 03:00": 20}
    days |= {"2000-01-01": 18, "2000-01-02": 20.5, "2000-01-09": 17}
    rows = temperature.degree_days(measured(days)).orderBy("obs_date").collect()
    assert [row[2:] for row in rows] == [
        (15, 3, 0, 3, 0),
        (18, 0, 0, 0, 0),
        (20.5, 0, 2.5, 0, 2.5),
        (17, 1, 0, 1, 2.5),
    ]


def test_autumn_frosts_start_on_1_july_and_zero_degrees_is_not_frost(measured):
    days = {
        "2000-06-30 23:59": -0.1,
        "2000-07-01": -1,
        "2001-06-30": 0,
        "2001-07-01": -1,
    }
    assert collect_tuples(temperature.frost_free_season(measured(days))) == [
        ("AA", 2000, 2, date(2000, 6, 30), date(2000, 7, 1), 0),
        ("AA", 2001, 1, None, date(2001, 7, 1), None),
    ]


def test_10_minute_lag_is_on_time_and_70_minute_lag_counts_as_dropped(spark):
    first = messages(
        reading("front", "2025-01-01 12:00"), reading("same minute", "2025-01-01 08:00")
    )
    lagging = (
        reading("behind", f"2025-01-01 {time}")
        for time in ("11:50", "11:49", "10:51", "10:50")
    )
    later = messages(*lagging, arrived_at="2025-01-01 00:01", shard_id=1)
    audit = feed.late_reading_audit(make_df(spark, "topic_messages", first + later))
    assert collect_tuples(audit) == [
        ("behind", 4, 3, 1, 70),
        ("front", 1, 0, 0, 0),
        ("same minute", 1, 0, 0, 0),
    ]


def test_archive_asof_join_only_looks_back_up_to_60_minutes(spark, measured):
    live = {"09:59": 50.0, "10:00": 13.0, "11:00": 9.0, "11:01": 50.0}
    payloads = (
        reading("Town AA", f"2025-01-01 {time}", temp_c=value)
        for time, value in live.items()
    )
    topic = make_df(spark, "topic_messages", messages(*payloads))
    cities = make_df(spark, "cities", [city("AA")])
    comparison = feed.live_vs_archive(
        messages=topic, cities=cities, observations=measured({"2025-01-01 10:00": 10})
    )
    assert collect_tuples(comparison) == [("AA", 4, 2, 1, 2)]


def test_grid_wraps_at_date_line_and_around_pole(spark, measured):
    stations = {
        "AA": (0.0, 179.75, 10),
        "BB": (0.0, -179.5, 20),
        "NP": (90.0, 0.0, -30),
    }
    cities = make_df(
        spark,
        "cities",
        [city(code, lat, lon) for code, (lat, lon, _) in stations.items()],
    )
    first, second, third = (
        measured({"2000-01-01": value}, code) for code, (*_, value) in stations.items()
    )
    interpolated = grid.daily_temperature_grid(first.union(second).union(third), cities)
    points = {row[1:3]: row[3:] for row in interpolated.collect()}
    assert points[0, -180] == (2, pytest.approx((4 * 10 + 20) / 5))
    assert sum(value == (1, -30) for value in points.values()) == 2 * 720


def test_return_levels_match_gumbel_frequency_factors(measured):
    years = {"2000-01-01": 5, "2000-07-01": 29, "2001-07-01": 30, "2002-07-01": 31}
    levels = {
        row.return_years: row.return_level
        for row in extremes.extreme_return_levels(measured(years)).collect()
    }
    assert levels == pytest.approx({10: 31.305, 50: 32.592, 100: 33.137}, abs=1e-3)


def test_daily_extremes_are_sorted_by_city_and_date(spark, sample_dir):
    keys = [
        (row[0], row[1] or date.min)
        for row in run_daily_extremes(spark, sample_dir).collect()
    ]
    assert len(keys) > 100 and keys == sorted(keys)
