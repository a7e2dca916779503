"""Boundary tests for column expressions."""

import pytest
from pyspark.sql.functions import lit

from meteo_spark.functions import calendar, compass, geo, text, units
from tests.tables import at


def evaluate(spark, column_func, dtype, values):
    df = spark.createDataFrame(list(enumerate(values)), f"position int, value {dtype}")
    return [
        row[1] for row in sorted(df.select("position", column_func("value")).collect())
    ]


def test_compass_sectors_include_lower_bound(spark):
    degrees = [0.0, 22.4, 22.5, 67.5, 157.4, 180.0, 337.4, 337.5, 360.0]
    assert evaluate(spark, compass.cardinal, "double", degrees) == [
        "N",
        "N",
        "NE",
        "E",
        "SE",
        "S",
        "NW",
        "N",
        "N",
    ]


def test_invalid_directions_map_to_unknown(spark):
    assert set(
        evaluate(spark, compass.cardinal, "double", [-1.0, 360.5, float("nan"), None])
    ) == {"Unknown"}


def test_winter_flag_winter_year_and_season_name(spark):
    times = [
        *map(
            at, ["2000-02-29", "2000-03-01", "2000-08-31", "2000-11-30", "2000-12-01"]
        ),
        None,
    ]
    assert evaluate(spark, calendar.winter_flag, "timestamp_ntz", times) == [
        1,
        0,
        0,
        0,
        1,
        0,
    ]
    assert evaluate(spark, calendar.winter_year, "timestamp_ntz", times) == [
        2000,
        2000,
        2000,
        2000,
        2001,
        None,
    ]
    seasons = ["winter", "spring", "summer", "autumn", "winter", None]
    assert evaluate(spark, calendar.season_name, "timestamp_ntz", times) == seasons


@pytest.mark.parametrize(
    "time", ["2024-03-31 02:30:00", "2024-10-27 02:30:00", "1969-12-31 23:59:59"]
)
def test_timestamp_arithmetic_ignores_session_time_zone(spark, time):
    def round_trip(column):
        return calendar.as_wall_clock(calendar.as_instant(column))

    assert evaluate(spark, calendar.period_start, "timestamp_ntz", [at(time)]) == [
        at(time[:13] + ":00")
    ]
    assert evaluate(spark, round_trip, "timestamp_ntz", [at(time)]) == [at(time)]
    assert evaluate(spark, calendar.day_key, "timestamp_ntz", [at(time)]) == [time[:10]]


def test_parse_live_time_accepts_only_valid_feed_timestamps(spark):
    invalid = [
        "2025-02-29 10:00",
        "2025-01-01 24:00",
        "2025-01-01T10:00",
        "2025-01-01 10:00\n",
    ]
    invalid += ["2025-1-1 1:00", "2025", ""]
    parsed = evaluate(
        spark, text.parse_live_time, "string", ["2024-02-29 23:45", *invalid]
    )
    assert parsed == [at("2024-02-29 23:45")] + [None] * len(invalid)


def test_mask_non_numeric_keeps_only_finite_decimals(spark):
    def parse(column):
        return text.mask_non_numeric(column).try_cast("double")

    assert evaluate(spark, parse, "string", ["-1.5", "+2", ".5", "1e2", "1E-2"]) == [
        -1.5,
        2,
        0.5,
        100,
        0.01,
    ]
    assert set(
        evaluate(
            spark,
            parse,
            "string",
            ["1d", "1f", "0x1p3", "Infinity", "-NaN", "1e999", "9" * 400],
        )
    ) == {None}


def test_hours_round_up_to_days(spark):
    assert evaluate(spark, units.hours_to_days, "int", [0, 1, 24, 25]) == [0, 1, 1, 2]


def test_great_circle_distances_along_equator(spark):
    def compute_distance_km(lon):
        return geo.great_circle_km(lit(0.0), lit(179.5), lit(0.0), lon)

    distances = evaluate(spark, compute_distance_km, "double", [179.5, -179.5, -0.5])
    assert distances == pytest.approx([0, 111.19493, 20015.0868])
