"""Test streaming queries across micro-batches: restarts, replays, out-of-order data, late data and failures."""

import os
import random
from collections import Counter
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from meteo_spark.plans.history import read_history
from meteo_spark.session import temporary_settings
from meteo_spark.sources.datasets import read_cities, read_observations, stream_messages
from meteo_spark.sources.messages import ARRIVAL_ORDER
from meteo_spark.sources.topic import FolderTopic
from meteo_spark.streaming import (
    alerts,
    alerts_sql,
    boards,
    boards_sql,
    compaction,
    episodes,
    episodes_sql,
    hourly_history,
    hourly_history_sql,
    live,
    live_sql,
    retention,
    retention_sql,
    row_tables,
    row_tables_sql,
    windows,
    windows_sql,
)
from meteo_spark.streaming.consumer import consume_topic
from meteo_spark.streaming.inbox import start_inbox
from meteo_spark.streaming.replay import replay
from meteo_spark.streaming.runner import (
    AVAILABLE_NOW,
    AS_FAST_AS_POSSIBLE,
    StreamGroup,
    start_appending,
)
from tests.tables import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    messages,
    reading,
    run_sql,
    read_rows,
    collect_tuples,
    write_tables,
)


def delete_last_commit(warehouse):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(str(warehouse.folder).removeprefix("file:")).glob(
        "_checkpoints/*/commits"
    ):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


def consume_with_restarts(spark, warehouse, data_dir, start, batches):
    """Consume each batch of messages in a new run, then simulate a crash and restart from the checkpoint."""
    for rows in batches:
        add_rows(data_dir, "topic_messages", rows)
        stream_df = stream_messages(spark, str(data_dir))
        for simulate_crash in (True, False):
            StreamGroup(
                partial(start, stream_df, warehouse=warehouse, trigger=AVAILABLE_NOW)
            ).await_termination()
            if simulate_crash:
                delete_last_commit(warehouse)


@pytest.fixture(scope="module")
def feed(awkward_dir):
    return read_rows(awkward_dir, "topic_messages")


@pytest.fixture(scope="module")
def disordered(feed):
    shuffled = random.Random(1).sample(feed, len(feed))
    return [shuffled[batch_index::3] for batch_index in range(3)]


def table(name, *excluded_columns):
    return lambda warehouse: warehouse.read(name).drop(*excluded_columns)


@pytest.mark.parametrize(
    ("start", "read", "statement"),
    [
        (row_tables.start_raw, table(row_tables.RAW), row_tables_sql.STREAM_RAW),
        (
            boards.start_current_conditions,
            table(boards.CURRENT_CONDITIONS, *ARRIVAL_ORDER, "bucket"),
            boards_sql.STREAM_CURRENT_CONDITIONS,
        ),
        (
            boards.start_windiest_locations,
            table(boards.WINDIEST_LOCATIONS, "event_date"),
            boards_sql.STREAM_WINDIEST_LOCATIONS,
        ),
        (
            episodes.start_rain_episodes,
            episodes.rain_episodes,
            episodes_sql.STREAM_RAIN_EPISODES,
        ),
        (
            episodes.start_silence_watch,
            episodes.silences,
            episodes_sql.STREAM_SILENT_LOCATIONS,
        ),
        (
            alerts.start_pressure_alerts,
            table(alerts.PRESSURE_ALERTS, "event_date"),
            alerts_sql.STREAM_PRESSURE_DROP_ALERTS,
        ),
    ],
    ids=["raw", "current", "windiest", "rain", "silences", "pressure"],
)
def test_output_is_unaffected_by_out_of_order_data_restarts_and_replays(
    spark, warehouse, tmp_path, awkward_dir, disordered, start, read, statement
):
    consume_with_restarts(spark, warehouse, tmp_path, start, disordered)
    assert_matches_sql(read(warehouse), awkward_dir, statement)


def test_hourly_history_counts_each_message_once(
    spark, warehouse, tmp_path, awkward_dir, disordered
):
    hourly_history.seed_hourly_history(warehouse, read_observations(spark, awkward_dir))
    start = partial(
        hourly_history.start_hourly_history, cities=read_cities(spark, awkward_dir)
    )
    consume_with_restarts(spark, warehouse, tmp_path, start, disordered)
    assert_matches_sql(
        hourly_history.hourly_history(warehouse),
        awkward_dir,
        hourly_history_sql.STREAM_HOURLY_HISTORY,
    )


def test_deduplicates_across_batches_and_restarts(
    spark, warehouse, tmp_path, awkward_dir, feed, disordered
):
    duplicates = [row | {"shard_id": row["shard_id"] + 10} for row in feed]
    consume_with_restarts(
        spark,
        warehouse,
        tmp_path,
        row_tables.start_distinct_readings,
        [*disordered, duplicates],
    )
    stored_df = warehouse.read(row_tables.DISTINCT_READINGS)
    keys_sql = f"SELECT location_name, event_time FROM ({row_tables_sql.STREAM_DISTINCT_READINGS})"
    assert_matches_sql(
        stored_df.select("location_name", "event_time"), awkward_dir, keys_sql
    )
    assert stored_df.filter("shard_id >= 10").isEmpty()


def test_every_message_is_accepted_or_quarantined_with_raw_payload(
    spark, warehouse, tmp_path, feed, disordered
):
    consume_with_restarts(
        spark, warehouse, tmp_path, row_tables.start_quarantine, disordered
    )
    payloads = {
        (row["shard_id"], row["message_offset"]): row["message_value"] for row in feed
    }
    accepted = warehouse.read(row_tables.ACCEPTED_READINGS).collect()
    quarantined = warehouse.read(row_tables.QUARANTINED_MESSAGES).collect()
    assert sorted(
        (row.shard_id, row.message_offset) for row in accepted + quarantined
    ) == sorted(payloads)
    assert quarantined and all(
        row.message_value == payloads[row.shard_id, row.message_offset]
        for row in quarantined
    )


@pytest.mark.parametrize(
    "one_machine", [True, False], ids=["local_settings", "cluster_settings"]
)
def test_live_tables_recover_open_windows_after_restart(
    spark, warehouse, tmp_path, monkeypatch, one_machine
):
    monkeypatch.setattr(
        "meteo_spark.streaming.runner.runs_on_one_machine", lambda _: one_machine
    )
    batches = [
        messages(
            reading(
                "Town",
                f"2025-01-01 {time}",
                temp_c=value,
                wind_kph=value,
                precip_mm=value,
            ),
            shard_id=shard,
        )
        for shard, (time, value) in enumerate(
            [("10:00", 4.0), ("10:20", 1.0), ("10:15", 2.0)]
        )
    ]
    consume_with_restarts(
        spark, warehouse, write_tables(tmp_path), live.start_live_tables, batches
    )
    assert_matches_sql(
        live.build_live_overview(warehouse), tmp_path, live_sql.STREAM_LIVE_TABLES
    )
    assert [len(warehouse.read(name).columns) for name in ("raw", "processed")] == [
        33,
        31,
    ]


def test_compaction_preserves_current_windows(spark, warehouse, monkeypatch):
    schema = "location_name string, window_start timestamp_ntz, window_end timestamp_ntz, value int"
    rng = random.Random(8)
    keys = [
        (name, at(day), at(f"{day} 01:00"))
        for name in ("Town", None)
        for day in ("2025-01-01", "2025-01-02")
    ]

    def compact_with_crash():
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(
                compaction,
                "_note_progress",
                Mock(side_effect=OSError("the application was killed")),
            )
            compaction.compact_log(warehouse, "log")

    compact = partial(compaction.compact_log, warehouse, "log")
    for batch_id, post_write_hook in enumerate(
        [compact, Mock(), compact, compact_with_crash, compact]
    ):
        batch_df = spark.createDataFrame(
            [(*key, batch_id) for key in rng.sample(keys, 2)], schema
        )
        warehouse.create_log("log", batch_df.schema)
        warehouse.write_batch("log", batch_df, batch_id)
        post_write_hook()
        expected = windows.get_current_rows(warehouse.read("log")).collect()
        assert_same_rows(
            compaction.current_windows(warehouse, "log").collect(), expected
        )
    assert warehouse.read("log_compacted").count() == len(expected)


def test_late_reading_updates_only_open_windows(spark, warehouse):
    batches = [
        [("08:05", 1), ("08:05", 1)],
        [("09:30", 2)],
        [("08:50", 8), ("07:00", 16)],
    ]
    rows = []
    for day, batch in enumerate(batches, 1):
        payloads = (
            reading("Town", f"2025-01-01 {time}", precip_mm=amount)
            for time, amount in batch
        )
        rows += messages(*payloads, arrived_at=f"2025-01-0{day}", shard_id=day)
    queries = []

    def start(*args):
        queries.append(windows.start_counted_precipitation(*args))
        return queries[0]

    replay(make_df(spark, "topic_messages", rows), warehouse, start)
    log_rows = warehouse.read(windows.COUNTED_PRECIPITATION).collect()
    rows_by_batch = [
        [row for row in log_rows if row.batch_id == batch_id] for batch_id in range(3)
    ]
    assert [
        {f"{row.window_start:%H:%M}": row.total_precip_mm for row in batch}
        for batch in rows_by_batch
    ] == [
        {"07:15": 2, "07:30": 2, "07:45": 2, "08:00": 2},
        {"08:45": 2, "09:00": 2, "09:15": 2, "09:30": 2},
        {"08:30": 8, "08:45": 10},
    ]
    last_progress = [
        progress for progress in queries[0].recentProgress if progress.numInputRows
    ][-1]
    assert last_progress.stateOperators[0].numRowsTotal == 5


@pytest.fixture
def unruly_topic(tmp_path):
    """Write three batches with late and duplicate readings, missing location names and null values.

    The malformed messages are synthetic.
    """

    def make_reading(name, time, value):
        return reading(name, f"2025-01-01 {time}", temp_c=value, precip_mm=value)

    batches = [
        [
            make_reading("Town", "08:05", 1.0),
            make_reading("Town", "08:05", 1.0),
            make_reading(None, "08:05", None),
            None,
            b"",
        ],
        [
            make_reading("Town", "09:30", 2.0),
            make_reading(None, "08:20", 4.0),
            make_reading("Town", "never", 8.0),
            b'{"cut',
        ],
        [
            make_reading("Town", "08:50", 16.0),
            make_reading("Town", "07:30", 32.0),
            make_reading("", "09:30", None),
        ],
    ]
    batch_rows = (
        messages(*batch, arrived_at=f"2025-01-0{day}", shard_id=day)
        for day, batch in enumerate(batches, 1)
    )
    return write_tables(tmp_path, topic_messages=sum(batch_rows, []))


@pytest.fixture
def cluster_state(monkeypatch):
    """Patch change log queries to start with cluster settings.

    Return a callable that lists the latest query's state operator metrics for each non-empty batch.
    """
    queries = []
    start_change_log = windows.start_change_log

    def start(*args):
        queries.append(start_change_log(*args))
        return queries[-1]

    monkeypatch.setattr(
        "meteo_spark.streaming.runner.runs_on_one_machine", lambda _: False
    )
    monkeypatch.setattr(windows, "start_change_log", start)
    return lambda: [
        progress.stateOperators[0]
        for progress in queries[-1].recentProgress
        if progress.numInputRows
    ]


def test_late_data_reads_window_state_once_per_batch_and_still_evicts_it(
    spark, unruly_topic, cluster_state
):
    original_settings = spark.conf.getAll
    assert_matches_sql(
        windows.run_stream_late_data(spark, unruly_topic),
        unruly_topic,
        windows_sql.STREAM_LATE_DATA,
    )
    n_updates = len(run_sql(unruly_topic, windows_sql.STREAM_UPDATE_LOG))
    assert (
        sum(state.customMetrics["rocksdbGetCount"] for state in cluster_state())
        == n_updates
    )
    assert [state.numRowsRemoved for state in cluster_state()] == [0, 0, 9]
    assert spark.conf.getAll == original_settings


def test_update_log_reads_window_state_once_per_version(
    spark, unruly_topic, cluster_state
):
    log_df = windows.run_stream_update_log(spark, unruly_topic)
    assert_matches_sql(log_df, unruly_topic, windows_sql.STREAM_UPDATE_LOG)
    assert (
        sum(state.customMetrics["rocksdbGetCount"] for state in cluster_state())
        == log_df.count()
    )


def test_state_row_tracking_can_be_toggled_between_runs(
    spark, warehouse, tmp_path, cluster_state
):
    tracking_enabled = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    for shard, (time, settings) in enumerate(
        [("10:00", tracking_enabled), ("10:15", {}), ("10:30", tracking_enabled)]
    ):
        payload = reading("Town", f"2025-01-01 {time}", precip_mm=1.0)
        add_rows(tmp_path, "topic_messages", messages(payload, shard_id=shard))
        with temporary_settings(spark, settings):
            stream_df = stream_messages(spark, str(tmp_path))
            windows.start_counted_precipitation(
                stream_df, warehouse, AVAILABLE_NOW
            ).awaitTermination()
    assert cluster_state()[-1].numRowsTotal == 6
    stored_df = windows.get_current_rows(warehouse.read(windows.COUNTED_PRECIPITATION))
    result_df = stored_df.select(*windows.WINDOW_KEY, "n_readings", "total_precip_mm")
    assert_matches_sql(result_df, tmp_path, windows_sql.STREAM_LATE_DATA)


def test_reading_on_slide_boundary_opens_four_windows_in_any_year(spark, tmp_path):
    days = ("0001-01-01", "1969-07-20", "2024-03-31", "9999-12-31")
    payloads = (reading("Town", f"{day} 02:00", temp_c=1.0) for day in days)
    result_df = windows.run_stream_avg_temp(
        spark, write_tables(tmp_path, topic_messages=messages(*payloads))
    )
    window_starts = sorted(row.window_start for row in result_df.collect())
    assert window_starts == [
        at(f"{day} {time}")
        for day in days
        for time in ("01:15", "01:30", "01:45", "02:00")
    ]


def test_change_log_rejects_stream_with_different_checkpoint(
    spark, warehouse, awkward_dir
):
    start = partial(
        windows.start_window_tables,
        stream_messages(spark, awkward_dir),
        warehouse,
        AVAILABLE_NOW,
    )
    start(["avg_temp"]).awaitTermination()
    with pytest.raises(ValueError, match="checkpoint"):
        start()


def test_one_failing_stream_stops_its_group(spark, warehouse, awkward_dir):
    stream_df = stream_messages(spark, awkward_dir)
    failing_df = stream_df.select(
        raise_error("out of order").cast("int").alias("value")
    )
    group = StreamGroup(
        partial(row_tables.start_raw, stream_df, warehouse, AS_FAST_AS_POSSIBLE),
        partial(start_appending, failing_df, warehouse, "doomed", AS_FAST_AS_POSSIBLE),
    )
    with pytest.raises(StreamingQueryException, match="out of order"):
        group.await_termination()
    assert not spark.streams.active


def test_starting_stream_preserves_session_settings(spark, awkward_dir):
    original_settings = spark.conf.getAll
    windows.run_stream_max_wind(spark, awkward_dir)
    assert spark.conf.getAll == original_settings


def test_inbox_loads_each_file_once_regardless_of_age(warehouse, tmp_path):
    files = [
        ("city=AA/first.csv", "time,rain (mm)\n2000-01-01T00:00,1\n"),
        ("city=AA/same again.csv", "time,rain (mm)\n2000-01-01T00:00,1\n"),
        ("stray.csv", "time,rain (mm)\n2000-01-01T00:00,9\n"),
        ("city=BB/2025/other.csv", "rain (mm),time\n2,2000-01-01T00:00\n"),
    ]
    for months_old, (name, text) in enumerate(files):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
        mtime = (tmp_path / name).stat().st_mtime - months_old * 31 * 86_400
        os.utime(tmp_path / name, (mtime, mtime))
        start_inbox(str(tmp_path), warehouse, AVAILABLE_NOW).awaitTermination()
        delete_last_commit(warehouse)
    assert collect_tuples(read_history(warehouse).select("city", "rain_mm")) == [
        ("AA", 1),
        ("AA", 1),
        ("BB", 2),
    ]


def test_feed_volume_counts_shard_lagging_by_four_days(spark, warehouse, tmp_path):
    on_time = messages(b"", b"", b"", arrived_at="2025-01-05")
    lagging = messages(b"", arrived_at="2025-01-01", shard_id=1)
    consume_with_restarts(
        spark,
        warehouse,
        tmp_path,
        windows.start_feed_volume,
        [on_time[:2], on_time[2:] + lagging],
    )
    assert collect_tuples(windows.shard_volumes(warehouse)) == [
        (0, at("2025-01-05"), 3),
        (1, at("2025-01-01"), 1),
    ]


def test_reading_log_records_run_number_for_each_message(spark, warehouse, tmp_path):
    for run_no, count in ((1, 2), (2, 1), (3, 0)):
        add_rows(
            tmp_path, "topic_messages", messages(*[b"{}"] * count, shard_id=run_no)
        )
        stream_df = stream_messages(spark, str(tmp_path))
        row_tables.start_reading_log(
            stream_df, warehouse, run_no, AVAILABLE_NOW
        ).awaitTermination()
    stored_df = warehouse.read(row_tables.READING_LOG).select(
        "shard_id", "message_offset", "run_no"
    )
    assert collect_tuples(stored_df) == [(1, 0, 1), (1, 1, 1), (2, 0, 2)]


def test_backlog_is_consumed_in_order_within_max_offsets_per_trigger(
    spark, warehouse, tmp_path
):
    backlog = messages(*[b"{}"] * 25) + messages(*[None] * 6, shard_id=1)
    topic = FolderTopic(str(tmp_path), {"maxOffsetsPerTrigger": "9"}, file_messages=2)
    topic.restore(make_df(spark, "topic_messages", backlog[::-1]))
    consume_topic(
        topic, warehouse, ["batched_readings", "message_archive"], AVAILABLE_NOW
    ).await_termination()
    assert collect_tuples(warehouse.read(row_tables.MESSAGE_ARCHIVE)) == collect_tuples(
        make_df(spark, "topic_messages", backlog)
    )
    stored_rows = sorted(
        warehouse.read("batched_readings")
        .select("shard_id", "batch_id", "message_offset")
        .collect()
    )
    assert [row.message_offset for row in stored_rows] == [*range(25), *range(6)]
    assert Counter(row.batch_id for row in stored_rows) == {0: 8, 1: 8, 2: 8, 3: 7}


def test_archiving_recovers_from_crash_and_includes_late_data(
    spark, warehouse, tmp_path, monkeypatch
):
    batches = [
        messages(b"{}", None, arrived_at=f"2025-01-0{day}", shard_id=n)
        for n, day in enumerate([1, 2, 3, 1])
    ]
    consume_with_restarts(
        spark,
        warehouse,
        write_tables(tmp_path),
        retention.start_raw_by_day,
        [sum(batches[:3], [])],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            warehouse,
            "empty_partition",
            Mock(side_effect=OSError("the application was killed")),
        )
        retention.archive_finished_days(warehouse)
    retention.archive_finished_days(warehouse)
    consume_with_restarts(
        spark, warehouse, tmp_path, retention.start_raw_by_day, batches[3:]
    )
    retention.archive_finished_days(warehouse)
    columns = (
        "shard_id",
        "message_offset",
        "arrival_date",
        "stored_in",
        "location_name",
        "last_updated",
        "temp_c",
    )
    stored_df = retention.read_all_raw_readings(warehouse).select(*columns)
    assert_matches_sql(stored_df, tmp_path, retention_sql.ARCHIVE_RAW_READINGS)
