"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col

from meteo_spark.jobs import all_jobs
from meteo_spark.operators.joins import BROADCAST_LIMIT_SETTING
from meteo_spark.operators.series import with_balanced_blocks
from meteo_spark.plans import history
from meteo_spark.plans.dashboards import observations_in_context
from meteo_spark.quality.deliveries import schema_report
from meteo_spark.session import temporary_settings
from meteo_spark.sources.datasets import read_csv_lines, read_observations, read_polls
from tests.tables import assert_matches_sql
from tests.test_against_sql import get_reference_sql

JOBS = all_jobs()

NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
TINY_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def plan_of(spark, sample_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_final_plan(JOBS[name](spark, sample_dir))


@pytest.fixture
def with_a_hot_day(spark, sample_dir):
    """Return the sample observations, skewed by adding ten times as many rows for a single city and day."""
    hot_key_df = spark.range(200_000).selectExpr(
        "'AA' AS city",
        "timestampadd(MILLISECOND, id, TIMESTAMP_NTZ '2000-01-01') AS time",
        "rand(1) AS temperature_2m_c",
    )
    return read_observations(spark, sample_dir).unionByName(
        hot_key_df, allowMissingColumns=True
    )


def test_scan_pushes_down_year_filter_and_prunes_columns(plan_of):
    plan = plan_of("sunniest_cities")
    assert "GreaterThanOrEqual(time,1980-01-01T00:00)" in plan
    assert (
        "ReadSchema: struct<time:timestamp_ntz,sunshine_duration_s:double,city:string>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "label_observations",
        "observations_in_context",
        "peak_wind_100m",
        "delivered_rows",
    ],
)
def test_plan_has_no_shuffle_sort_or_python_udf(plan_of, name):
    assert not re.search(r"\bExchange|Sort|Python|Pandas", plan_of(name))


@pytest.mark.parametrize(
    ("name", "parser"), [("flat_readings", "from_json"), ("delivered_rows", "from_csv")]
)
def test_filters_do_not_duplicate_parsing(spark, sample_dir, name, parser):
    df = JOBS[name](spark, sample_dir)
    assert (
        get_final_plan(
            df.where(col(df.columns[3]).isNull() | col(df.columns[4]).isNull())
        ).count(parser)
        == 1
    )


@pytest.mark.parametrize(
    "name", ["coverage_gaps", "fill_temperature_gaps", "neighbour_temperature_check"]
)
def test_observations_are_scanned_once(plan_of, name):
    assert plan_of(name).count("observations.parquet") == 1


@pytest.mark.parametrize(
    "name",
    [
        "load_city_files",
        "refresh_daily_wind",
        "peak_wind_100m",
        "observations_in_context",
        "neighbour_temperature_check",
        "nearest_archive_city",
        "late_reading_audit",
        "storm_systems",
        "stream_temperature_anomaly",
    ],
)
def test_joins_match_reference_with_broadcast_disabled(spark, awkward_dir, name):
    with temporary_settings(spark, NO_BROADCASTS):
        result_df = JOBS[name](spark, awkward_dir)
        assert not re.search("Broadcast|Cartesian", get_final_plan(result_df))
        assert_matches_sql(result_df, awkward_dir, get_reference_sql(name))


def test_skew_join_splits_hot_key(spark, with_a_hot_day):
    with temporary_settings(spark, NO_BROADCASTS | TINY_PARTITIONS):
        assert "skew=true" in get_final_plan(observations_in_context(with_a_hot_day))


def test_skew_join_splits_large_file_despite_downstream_group_by_file(
    spark, sample_dir
):
    hot_key_df = spark.range(1000, 50_000).selectExpr(
        "1L AS file_id", "id AS line_no", "string(rand(1)) AS line_text"
    )
    lines_df = read_csv_lines(spark, sample_dir).unionByName(
        hot_key_df, allowMissingColumns=True
    )
    with temporary_settings(spark, NO_BROADCASTS | TINY_PARTITIONS):
        assert "skew=true" in get_final_plan(schema_report(lines_df))


def test_skewed_city_partition_is_written_by_multiple_tasks(
    spark, warehouse, with_a_hot_day
):
    with temporary_settings(spark, TINY_PARTITIONS):
        history.import_history(warehouse, with_a_hot_day)
    assert (
        sum(
            "/city=AA/" in path for path in warehouse.read(history.HISTORY).inputFiles()
        )
        > 1
    )


def test_outages_span_blocks_of_skewed_series(spark, awkward_dir):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        polls_df = read_polls(spark, awkward_dir).where("asked_name = 'Town AA'")
        assert (
            with_balanced_blocks(polls_df, ["asked_name"], ["poll_id"])
            .select("block")
            .distinct()
            .count()
            == 8
        )
        assert_matches_sql(
            JOBS["poll_outages"](spark, awkward_dir),
            awkward_dir,
            get_reference_sql("poll_outages"),
        )
