"""Test the summaries and standard reports on hand-computed cases, including their options and sort order."""

import json

import pytest

from meteo_spark.plans import adhoc, reports, summaries
from meteo_spark.plans.summaries_sql import REPORT_TABLES
from tests.tables import (
    assert_same_rows,
    make_df,
    hours_from,
    observation,
    run_sql,
    collect_tuples,
)


@pytest.fixture
def history(spark):
    return lambda *rows: make_df(spark, "observations", rows)


@pytest.mark.parametrize(
    ("amounts", "weighted", "plain"),
    [([0.5] * 24, 288, 12), ([1.0, 2.0, None], 9, 3), ([None], None, None)],
)
def test_precipitation_is_weighted_by_daily_row_count_by_default(
    history, amounts, weighted, plain
):
    hours = hours_from("2000-05-01", len(amounts))
    df = history(
        *(
            observation("AA", hour, precipitation_mm=mm)
            for hour, mm in zip(hours, amounts, strict=True)
        )
    )
    assert summaries.cloudy_season(df).first().total_precipitation_mm == weighted
    assert (
        summaries.cloudy_season(df, true_total=True).first().total_precipitation_mm
        == plain
    )


def test_cloudy_days_are_cloudy_rows_divided_by_24_rounded_up(history):
    rows = [
        observation(f"{count:02}", "2000-05-01", cloud_cover_percent=cover)
        for count in (0, 1, 24, 25)
        for cover in [51] * count + [50, None]
    ]
    assert [
        row[2] for row in collect_tuples(summaries.cloudy_season(history(*rows)))
    ] == [0, 1, 1, 2]


def test_winter_groups_january_and_december_by_calendar_year(history):
    readings = {
        "2000-01-05": -4.0,
        "2000-12-05": 2.0,
        "2000-07-05": 20.0,
        "1999-12-31": -9.0,
    }
    rows = (
        observation("AA", day, temperature_2m_c=temp_c)
        for day, temp_c in readings.items()
    )
    summary_df = summaries.winter_summary(history(*rows))
    assert [row[1:4] for row in collect_tuples(summary_df)] == [
        (1999, 1, -9),
        (2000, 0, 20),
        (2000, 1, -1),
    ]


def test_windiest_winter_days_respects_scope(history):
    rows = [
        observation(city, f"2000-01-0{day}", wind_speed_10m_kmh=base_speed + day)
        for city, base_speed in (("AA", 10.0), ("BB", 50.0))
        for day in range(1, 6)
    ]
    wind_df = summaries.daily_wind(
        history(*rows, observation("AA", "2000-06-01", wind_speed_10m_kmh=99.0))
    )

    def get_speeds(scope):
        return [
            row.avg_wind_speed_10m_kmh
            for row in reports.windiest_winter_days(wind_df, scope=scope).collect()
        ]

    assert get_speeds("list") == [15, 14, 13]
    assert sorted(get_speeds("city")) == [13, 14, 15, 53, 54, 55]
    assert sorted(get_speeds("global")) == [53, 54, 55]
    with pytest.raises(ValueError, match="scope"):
        get_speeds("region")


def test_peak_wind_keeps_ties_and_allows_all_ranks_from_one_day(history):
    speeds = zip(
        hours_from("2000-01-01", 5), (90.0, 80.0, 70.0, 70.0, 60.0), strict=True
    )
    df = history(
        *(observation("AA", hour, wind_speed_100m_kmh=speed) for hour, speed in speeds)
    )
    assert [row[2] for row in collect_tuples(reports.peak_wind_100m(df))] == [
        90,
        80,
        70,
        70,
    ]
    assert [row[2] for row in collect_tuples(reports.peak_wind_days(df))] == [90]


def test_snowfall_covers_full_year_unless_winter_only(history):
    df = history(
        observation("AA", "2000-01-10", snowfall_cm=1.0),
        observation("AA", "2000-04-10", snowfall_cm=2.0),
        observation("BB", "2000-04-10", snowfall_cm=5.0),
    )
    assert collect_tuples(reports.snowfall_by_year(df)) == [("AA", 2000, 1, 3)]
    assert collect_tuples(reports.snowfall_by_year(df, winter_only=True)) == [
        ("AA", 2000, 1, 1)
    ]
    assert reports.snowfall_rank(df).collect() == [
        ("BB", 2000, 1, 5),
        ("AA", 2000, 2, 3),
    ]
    assert reports.snowfall_rank(df, winter_only=True).collect() == [("AA", 2000, 1, 1)]


def test_start_year_boundary_is_inclusive(history):
    df = history(
        observation(
            "AA", "1999-12-31 23:00", cloud_cover_percent=0, temperature_2m_c=1.0
        ),
        observation(
            "AA", "2000-01-01 00:00", cloud_cover_percent=80, temperature_2m_c=2.0
        ),
    )
    assert collect_tuples(reports.cloud_cover_by_city(df)) == [("AA", 80)]
    assert collect_tuples(reports.yearly_avg_temperature(df, since=2000)) == [
        ("AA", 2000, 2)
    ]


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (reports.run_temperature_radiation_trend, ["city", "year"]),
        (reports.run_snowfall_rank, ["year", "snowfall_rank"]),
        (reports.run_cloud_cover_by_city, ["avg_cloud_cover_percent"]),
        (reports.run_windiest_winter_days, ["city", "rank_windiest_days", "day"]),
    ],
)
def test_reports_are_sorted_with_nulls_first(spark, awkward_dir, job, order):
    keys = [
        [(row[name] is not None, row[name]) for name in order]
        for row in job(spark, awkward_dir).collect()
    ]
    assert keys == sorted(keys)


def test_hottest_months_are_sorted_by_descending_temperature(spark, sample_dir):
    max_temps = [
        row.max_monthly_temp
        for row in reports.run_hottest_months(spark, sample_dir).collect()
    ]
    assert len(max_temps) == 5 and max_temps == sorted(max_temps, reverse=True)


def test_saved_statements_match_duckdb(spark, sample_dir):
    results = adhoc.run_adhoc_sql_reports(spark, sample_dir).collect()
    for name, statement in adhoc.SAVED_STATEMENTS.items():
        expected = run_sql(sample_dir, f"WITH {REPORT_TABLES} {statement}").fetchall()
        assert expected
        assert_same_rows(
            [
                json.loads(row.result_row).values()
                for row in results
                if row.report == name
            ],
            expected,
        )


def test_custom_sql_is_case_insensitive_and_allows_trailing_semicolon(
    spark, awkward_dir
):
    queries = {
        "peak": "SELECT MAX(Temperature_2m_C) AS peak, EXTRACT(YEAR FROM MIN(time)) AS since FROM Data;"
    }
    assert collect_tuples(adhoc.run_adhoc_sql_reports(spark, awkward_dir, queries)) == [
        ("peak", '{"peak":41.5,"since":1969}')
    ]
