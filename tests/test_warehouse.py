"""Tests for warehouse loads and builds: partition isolation, idempotency and crash recovery."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import assert_true, col, raise_error, udf

from meteo_spark import storage
from meteo_spark.plans import analyses, build, history, reports, summaries
from meteo_spark.plans.adhoc import register_table_views
from meteo_spark.session import temporary_settings
from meteo_spark.sources.csv_files import delivered_rows, read_city_files
from meteo_spark.sources.datasets import read_cities, read_csv_lines, read_observations
from meteo_spark.sources.warehouse import Warehouse
from tests.tables import (
    assert_same_rows,
    csv_file,
    make_df,
    observation,
    collect_tuples,
)

HEADER = "time,temperature_2m (°C)"

STORED = [
    observation("AA", "1999-01-01", temperature_2m_c=1.0),
    observation("AA", "2000-01-01", temperature_2m_c=2.0),
    observation("AA", "2000-01-01", temperature_2m_c=2.0),
    observation("AA", "2000-06-01", temperature_2m_c=3.0),
    observation("AA", None, temperature_2m_c=4.0),
    observation("BB", "2000-01-01", temperature_2m_c=5.0),
]
DELIVERY = [
    *csv_file(
        1, "AA", HEADER, "2000-01-01T00:00,10", "2001-01-01T00:00,11", "never,12"
    ),
    *csv_file(2, "BB", HEADER),
    *csv_file(3, "C'", HEADER, "2000-01-01T00:00,13"),
]
LOADS = [
    (history.append_delivery, [1, 2, 2, 3, 4, 5, 10, 11, 12, 13]),
    (history.reload_cities, [5, 10, 11, 12, 13]),
    (history.upsert_delivery, [1, 3, 4, 5, 10, 11, 13]),
]


@pytest.fixture(scope="module")
def delivered(spark):
    return delivered_rows(make_df(spark, "csv_lines", DELIVERY))


@pytest.fixture
def stocked(spark, warehouse):
    history.import_history(warehouse, make_df(spark, "observations", STORED))
    return warehouse


def temperatures(warehouse):
    return sorted(
        row.temperature_2m_c for row in history.read_history(warehouse).collect()
    )


def local(warehouse):
    return Path(str(warehouse.folder).removeprefix("file:"))


def reopen_warehouse(warehouse):
    """Reopen the warehouse folder with no registered tables, simulating a new session without a metastore."""
    return Warehouse(
        warehouse.spark, str(warehouse.folder), f"{warehouse.database}_again"
    )


@pytest.mark.parametrize(("load", "expected"), LOADS)
def test_load_is_idempotent_and_preserves_other_city_partitions(
    stocked, delivered, load, expected
):
    unaffected_files = set(local(stocked).glob("data/city=BB/**/*.parquet"))
    load(stocked, delivered)
    assert temperatures(stocked) == expected
    restarted = reopen_warehouse(stocked)
    load(restarted, delivered)
    assert temperatures(restarted) == expected
    assert (
        unaffected_files
        and set(local(stocked).glob("data/city=BB/**/*.parquet")) == unaffected_files
    )


@pytest.mark.parametrize(("load", "expected"), LOADS)
def test_initial_load_creates_history_table(warehouse, delivered, load, expected):
    load(warehouse, delivered)
    assert temperatures(warehouse) == [value for value in expected if value >= 10]


def test_append_completes_partially_loaded_file(stocked, delivered):
    history.append_delivery(stocked, delivered.filter("line_no = 2"))
    history.append_delivery(stocked, delivered)
    assert temperatures(stocked) == LOADS[0][1]


def test_append_ignores_uncommitted_task_output_from_killed_job(stocked, delivered):
    table_dir = local(stocked) / "data"
    existing_files = set(table_dir.rglob("*.parquet"))
    history.append_delivery(stocked, delivered)
    # Move the new files back to the staging directory that holds finished task output until job commit.
    for path in set(table_dir.rglob("*.parquet")) - existing_files:
        staged_path = (
            table_dir
            / "_temporary/0/task_202501010000_0001_m_000000"
            / path.relative_to(table_dir)
        )
        staged_path.parent.mkdir(parents=True, exist_ok=True)
        path.rename(staged_path)

    restarted = reopen_warehouse(stocked)
    history.append_delivery(restarted, delivered)
    assert temperatures(restarted) == LOADS[0][1]


def test_append_treats_unregistered_partitions_as_loaded(spark, stocked, delivered):
    history.append_delivery(stocked, delivered)
    spark.sql(
        f"ALTER TABLE {stocked.qualified('data')} DROP PARTITION (city = 'AA', year = 2001)"
    )
    history.append_delivery(
        Warehouse(spark, str(stocked.folder), stocked.database), delivered
    )
    assert temperatures(stocked) == LOADS[0][1]


def test_upsert_recovers_from_crash_during_partition_overwrite(
    stocked, delivered, monkeypatch
):
    def crash_after_deleting_old_files(warehouse, name, df):
        for path in local(warehouse).glob("data/city=AA/**/*.parquet"):
            if path.parent.name in ("city=AA", "year=2000"):
                path.unlink()
        raise OSError("the application was killed")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            Warehouse, "_overwrite_partitions", crash_after_deleting_old_files
        )
        history.upsert_delivery(stocked, delivered)
    assert 3 not in temperatures(stocked)

    restarted = reopen_warehouse(stocked)
    history.upsert_delivery(restarted, delivered)
    assert temperatures(restarted) == LOADS[2][1]


def test_append_loads_replaced_file_in_full_and_skips_unchanged_file(
    spark, warehouse, tmp_path
):
    path = tmp_path / "ab.csv"
    for values in ([1, 2], [3, 4, 5], None):
        if values:
            path.write_text(
                "\n".join([HEADER, *(f"2000-01-01T00:00,{value}" for value in values)]),
                encoding="utf-8",
            )
        history.append_delivery(
            warehouse, delivered_rows(read_city_files(spark, [("AB", str(path))]))
        )
    assert temperatures(warehouse) == [1, 2, 3, 4, 5]


def test_write_failure_in_final_stage_preserves_existing_rows(
    stocked, delivered, monkeypatch
):
    def fail_after_shuffle(df, _partition_by):
        return df.repartition(2).withColumn(
            "rain_mm", raise_error("the disk is full").cast("double")
        )

    monkeypatch.setattr(
        "meteo_spark.sources.warehouse._by_partition", fail_after_shuffle
    )
    for load in (
        history.reload_cities,
        history.upsert_delivery,
        history.import_history,
    ):
        with pytest.raises(Exception, match="the disk is full"):
            load(stocked, delivered)
        assert temperatures(reopen_warehouse(stocked)) == [1, 2, 2, 3, 4, 5]


def test_recover_completes_reload_interrupted_between_renames(
    stocked, delivered, monkeypatch
):
    original_move_to = storage.SharedPath.move_to

    def crash_before_final_rename(path, target):
        if str(target).endswith("/data/city=AA"):
            raise OSError("the application was killed")
        original_move_to(path, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage.SharedPath, "move_to", crash_before_final_rename)
        history.reload_cities(stocked, delivered)
    restarted = reopen_warehouse(stocked)
    restarted.recover(history.HISTORY)
    assert temperatures(restarted) == LOADS[1][1]


def test_upsert_preserves_other_years_and_skips_partition_sync(
    stocked, delivered, monkeypatch
):
    unaffected_files = set(local(stocked).glob("data/city=AA/year=1999/*.parquet"))
    monkeypatch.setattr(Warehouse, "_sync_partitions", broken)
    history.upsert_delivery(stocked, delivered)
    assert temperatures(stocked) == LOADS[2][1]
    assert (
        unaffected_files
        and set(local(stocked).glob("data/city=AA/year=1999/*.parquet"))
        == unaffected_files
    )


def test_log_is_partitioned_daily_and_ignores_replayed_batches(spark, warehouse):
    warehouse.create_log("log", spark.range(2).schema)
    for batch_id in (0, 1, 1, 1439, 1440):
        warehouse.write_batch("log", spark.range(2), batch_id)
    assert dict(warehouse.read("log").groupBy("batch_id").count().collect()) == {
        0: 2,
        1: 2,
        1439: 2,
        1440: 2,
    }
    assert spark.sql(f"SHOW PARTITIONS {warehouse.qualified('log')}").count() == 2


def test_reports_with_start_year_prune_earlier_partitions(stocked):
    for name in ("cloud_cover_by_city", "sunniest_cities"):
        plan = (
            analyses.analyse(stocked, name)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert re.search(r"PartitionFilters: \[[^]]*year#\d+ >= ", plan)


@pytest.fixture(scope="module")
def with_register(spark, awkward_dir):
    warehouse = history.create_scratch_history(spark, awkward_dir)
    warehouse.replace(analyses.CITIES, read_cities(spark, awkward_dir))
    return warehouse


@pytest.mark.parametrize(
    "name", sorted(analyses.ANALYSES.keys() - reports.STANDARD_REPORTS.keys())
)
def test_every_analysis_runs_on_stored_history(with_register, name):
    result_df = analyses.analyse(with_register, name)
    assert len(set(result_df.columns)) == len(result_df.columns) and result_df.head(1)


def test_append_matches_columns_by_name_and_replace_overwrites_all_partitions(
    spark, warehouse
):
    warehouse.replace("pairs", spark.createDataFrame([(1, 2)], "a int, b int"), ["a"])
    warehouse.append("pairs", spark.createDataFrame([(4, 3)], "b int, a int"))
    assert collect_tuples(warehouse.read("pairs").select("a", "b")) == [(1, 2), (3, 4)]
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        warehouse.replace(
            "pairs", spark.createDataFrame([(5, 6)], "a int, b int"), ["a"]
        )
    assert collect_tuples(
        reopen_warehouse(warehouse).read("pairs").select("a", "b")
    ) == [(5, 6)]


def test_rejects_unknown_table_and_conflicting_locations(spark, warehouse, tmp_path):
    with pytest.raises(LookupError, match="no table"):
        warehouse.read("missing")
    with pytest.raises(ValueError, match="lies in"):
        Warehouse(spark, str(tmp_path), warehouse.database)
    (tmp_path / "data").mkdir()
    with pytest.raises(ValueError, match="other files"):
        Warehouse(spark, str(tmp_path), "elsewhere")


def test_wind_refresh_matches_full_rebuild_and_preserves_other_years(
    spark, warehouse, sample_dir
):
    observations_df = read_observations(spark, sample_dir)
    history.import_history(warehouse, observations_df)
    summaries.rebuild_summary(warehouse, "wind", observations_df)
    unaffected_files = set(local(warehouse).glob("wind/year=1980/*.parquet"))

    recent_df = delivered_rows(read_csv_lines(spark, sample_dir)).filter(
        "time IS NULL OR year(time) >= 2000"
    )
    history.append_delivery(warehouse, recent_df)
    summaries.refresh_summary(
        warehouse,
        "wind",
        warehouse.read(history.HISTORY),
        summaries.affected_days(recent_df),
    )
    expected_df = summaries.daily_wind(history.read_history(warehouse))
    assert_same_rows(
        warehouse.read("wind").drop("year").collect(), expected_df.collect()
    )
    assert (
        unaffected_files
        and set(local(warehouse).glob("wind/year=1980/*.parquet")) == unaffected_files
    )


@pytest.mark.parametrize("load", [history.append_delivery, history.upsert_delivery])
def test_incremental_build_matches_full_rebuild(stocked, delivered, load):
    build.build_warehouse(stocked, delivered.limit(0), incremental=True)
    build.build_warehouse(stocked, delivered, load, incremental=True)
    for name in summaries.REPORT_TABLES:
        expected_df = summaries.SUMMARIES[name].derive(history.read_history(stocked))
        assert_same_rows(stocked.read(name).collect(), expected_df.collect())


def test_incremental_build_rejects_reload(warehouse, delivered):
    with pytest.raises(ValueError, match="full rebuild"):
        build.build_warehouse(
            warehouse, delivered, history.reload_cities, incremental=True
        )


def broken(*_):
    raise OSError("the disk is full")


def test_build_reports_failed_stage_and_completes_on_restart(
    spark, stocked, delivered, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(build.BuildFailed) as exc_info:
        patch.setitem(summaries.SUMMARIES, "wind", summaries.Summary(broken))
        build.build_warehouse(stocked, delivered)
    assert (
        str(exc_info.value)
        == "load succeeded, winter succeeded, wind failed, cloudy_season succeeded"
    )

    restarted = reopen_warehouse(stocked)
    assert {stage.status for stage in build.build_warehouse(restarted, delivered)} == {
        "succeeded"
    }
    register_table_views(restarted)
    row_counts = {
        name: spark.sql(f"SELECT count(*) FROM {name}").first()[0]
        for name in restarted.tables()
    }
    assert row_counts == {"data": 10, "winter": 7, "wind": 7, "cloudy_season": 6}


def test_failed_load_skips_summaries(warehouse, delivered):
    with pytest.raises(build.BuildFailed) as exc_info:
        build.build_warehouse(warehouse, delivered, broken)
    assert [stage.status for stage in exc_info.value.stages] == [
        "failed",
        "skipped",
        "skipped",
        "skipped",
    ]


def test_reports_from_stored_tables_match_reports_from_observations(
    spark, awkward_dir, delivered
):
    warehouse = history.create_scratch_history(spark, awkward_dir)
    build.build_warehouse(warehouse, delivered.limit(0))
    for name in reports.STANDARD_REPORTS:
        expected_df = getattr(reports, f"run_{name}")(spark, awkward_dir)
        assert_same_rows(
            analyses.analyse(warehouse, name).collect(), expected_df.collect()
        )


# Synthetic data: uneven row counts per day, duplicates, and rows with a null city, time or measurements.
IRREGULAR_OBSERVATIONS = [
    observation(
        "AA",
        "1979-12-30 23:00",
        temperature_2m_c=30.0,
        snowfall_cm=1.0,
        wind_speed_10m_kmh=5.0,
    ),
    observation(
        "AA",
        "1979-12-31 00:30",
        temperature_2m_c=31.0,
        cloud_cover_percent=51,
        precipitation_mm=1.5,
    ),
    *[
        observation(
            "AA",
            "1980-01-01 00:00",
            temperature_2m_c=32.0,
            snowfall_cm=2.0,
            precipitation_mm=1.0,
        )
    ]
    * 2,
    observation("AA", "1980-01-01 02:00", temperature_2m_c=2.0),
    observation("AA", "1980-01-01 03:00"),
    observation("AA", "1980-01-02 03:00", temperature_2m_c=6.0),
    observation(
        "AA", None, temperature_2m_c=40.0, snowfall_cm=8.0, wind_speed_10m_kmh=99.0
    ),
    observation("BB", "2000-06-01"),
    observation("CC", None),
    observation(None, "2000-01-01", temperature_2m_c=1.0),
    observation(None, "1500-06-01", temperature_2m_c=1.0),
]
IRREGULAR_DIGEST = [
    ("AA", 1979, 1, 0, None, 1.0, 1),
    ("AA", 1980, 0, 47, 18.0, 4.0, 0),
    ("BB", 2000, 0, 0, None, None, 0),
    (None, 2000, 0, 4_379_279, 1.0, None, 0),
]


@pytest.mark.parametrize(
    ("rows", "digest"),
    [(IRREGULAR_OBSERVATIONS, IRREGULAR_DIGEST), ([], [])],
    ids=["uneven", "empty"],
)
def test_summaries_and_digest_weight_observations_equally(
    spark, warehouse, delivered, rows, digest
):
    history.import_history(warehouse, make_df(spark, "observations", rows))
    build.build_warehouse(warehouse, delivered.limit(0))
    for name in summaries.REPORT_TABLES:
        expected_df = summaries.SUMMARIES[name].derive(history.read_history(warehouse))
        assert warehouse.read(name).dtypes == expected_df.dtypes
        assert collect_tuples(warehouse.read(name)) == collect_tuples(expected_df)
    assert collect_tuples(analyses.yearly_digest(warehouse)) == digest


def filter_history(monkeypatch, warehouse, condition):
    original_read = warehouse.read
    conditions = {history.HISTORY: condition}
    monkeypatch.setattr(
        warehouse,
        "read",
        lambda name: original_read(name).filter(conditions.get(name, "true")),
    )


def test_summaries_and_digest_each_scan_history_once(
    spark, stocked, delivered, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    filter_history(
        monkeypatch,
        stocked,
        udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()(),
    )
    build.build_warehouse(stocked, delivered, load=Mock())
    rows_read_by_build = rows_read.value
    analyses.yearly_digest(stocked).collect()
    assert (rows_read_by_build, rows_read.value - rows_read_by_build) == (
        len(STORED),
        len(STORED),
    )


def test_daily_totals_are_not_reaggregated(stocked):
    wind_df = summaries.daily_wind(
        summaries.report_totals(stocked.read(history.HISTORY))
    )
    assert not re.search(
        "Aggregate|Exchange", wind_df._jdf.queryExecution().executedPlan().toString()
    )


def test_unreadable_history_fails_every_summary(stocked, delivered, monkeypatch):
    filter_history(
        monkeypatch, stocked, assert_true(col("temperature_2m_c") < 5).isNull()
    )
    with pytest.raises(build.BuildFailed) as exc_info:
        build.build_warehouse(stocked, delivered, load=Mock())
    assert (
        str(exc_info.value)
        == "load succeeded, winter failed, wind failed, cloudy_season failed"
    )


def test_intermediate_results_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    shared_dir = Path(str(storage.shared_folder(spark)).removeprefix("file:"))
    outer_scope_df = storage.materialize(spark.range(5))
    with storage.scratch_scope():
        database = Warehouse.scratch(spark).database
        files = [
            Path(path.removeprefix("file:"))
            for path in storage.materialize(spark.range(5)).inputFiles()
        ]
        assert files and all(
            path.exists() and path.is_relative_to(shared_dir) for path in files
        )
    assert not any(path.exists() for path in files)
    assert not spark.catalog.databaseExists(database)
    assert outer_scope_df.count() == 5


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(cluster_session)
