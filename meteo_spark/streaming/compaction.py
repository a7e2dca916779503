"""Compaction of the window change logs to keep reads fast.

A change log gains files every minute and holds many versions of each window. Compaction upserts its
new batches into ``<log>_compacted``, which has one row per window and is partitioned by day. It can run
on any schedule while the stream is active; readers then need only that table and the log's latest batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meteo_spark.functions.calendar import calendar_date
from meteo_spark.sources.warehouse import BATCHES_PER_DAY, Warehouse
from meteo_spark.streaming.replay import replay_archive
from meteo_spark.streaming.windows import (
    COUNTED_PRECIPITATION,
    WINDOW_KEY,
    get_current_rows,
    get_latest_versions,
    start_counted_precipitation,
)


def _compacted(log: str) -> str:
    return f"{log}_compacted"


def _progress_table_name(log: str) -> str:
    return f"{log}_compactions"


def _read_recent_batches(warehouse: Warehouse, log: str) -> DataFrame:
    """Read the log from the last compacted batch onward, inclusive because that batch may have been incomplete."""
    start_batch_id = 0
    if warehouse.has_files(_progress_table_name(log)):
        start_batch_id = (
            warehouse.read(_progress_table_name(log)).agg(F.max("batch_id")).first()[0]
            or 0
        )
    is_recent = (col("batch_day") >= start_batch_id // BATCHES_PER_DAY) & (
        col("batch_id") >= start_batch_id
    )
    return warehouse.read(log).filter(is_recent).drop("batch_day")


def _note_progress(warehouse: Warehouse, log: str, batch_id: int) -> None:
    progress = warehouse.spark.range(batch_id, batch_id + 1, numPartitions=1).toDF(
        "batch_id"
    )
    warehouse.create(_progress_table_name(log), progress.schema)
    warehouse.append(_progress_table_name(log), progress)


def compact_log(warehouse: Warehouse, log: str) -> None:
    """Upsert the batches since the last compaction into the compacted table. Safe to rerun after a crash."""
    recent_batches = _read_recent_batches(warehouse, log)
    last_batch_id = recent_batches.agg(F.max("batch_id")).first()[0]
    if last_batch_id is None:
        return
    latest_versions = get_latest_versions(
        recent_batches.filter(col("batch_id") <= last_batch_id)
    )
    updates = latest_versions.withColumn("window_date", calendar_date("window_start"))
    warehouse.create(_compacted(log), updates.schema, ["window_date"])
    warehouse.upsert(_compacted(log), updates, WINDOW_KEY)
    _note_progress(warehouse, log, last_batch_id)


def current_windows(warehouse: Warehouse, log: str) -> DataFrame:
    """Return the latest row for each window, reading only the compacted table and recent batches."""
    versions = _read_recent_batches(warehouse, log)
    if warehouse.exists(_compacted(log)):
        versions = versions.unionByName(
            warehouse.read(_compacted(log)).drop("window_date")
        )
    return get_current_rows(versions)


def run_compact_window_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into a change log of precipitation windows, and compact it to one row per window."""
    warehouse = replay_archive(spark, data_dir, start_counted_precipitation)
    compact_log(warehouse, COUNTED_PRECIPITATION)
    return current_windows(warehouse, COUNTED_PRECIPITATION).select(
        *WINDOW_KEY, "n_readings", "total_precip_mm"
    )
