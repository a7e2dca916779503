"""Check every job that can be expressed in SQL against its DuckDB reference query."""

import importlib
import re

import pytest

from meteo_spark.jobs import all_jobs
from tests.tables import assert_matches_sql, write_tables

JOBS = all_jobs()

# Jobs with approximate, model-based, random or free-form output. These are covered by their own test modules.
WITHOUT_SQL = {
    "adhoc_sql_reports",
    "apparent_temperature_model",
    "approx_feed_coverage",
    "approx_temperature_percentiles",
    "corrected_warming_trend",
    "encoded_messages",
    "forecast_next_day_temperature",
    "forecast_next_hour_rain",
    "publish_readings",
    "series_break_detection",
    "stream_gust_percentiles",
    "stream_temperature_nowcast",
    "temperature_patterns",
    "unusual_observations",
    "weather_day_types",
    "weibull_wind_fit",
}


def get_reference_sql(name):
    """Return the SQL constant named after the job from its sibling ``_sql`` module."""
    return getattr(
        importlib.import_module(f"{JOBS[name].__module__}_sql"), name.upper()
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(JOBS.keys() - WITHOUT_SQL))
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result = JOBS[name](spark, data_dir)
    assert_matches_sql(result, data_dir, get_reference_sql(name))
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython",
        result._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize("name", sorted(WITHOUT_SQL))
def test_job_without_sql_handles_empty_tables(spark, empty_dir, name):
    expected = [(None, 0, 0, 0)] if name == "approx_feed_coverage" else []
    assert JOBS[name](spark, empty_dir).collect() == expected
