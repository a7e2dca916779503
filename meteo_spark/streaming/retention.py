"""Retention for raw readings: a live table partitioned by arrival date, and a compacted archive.

Spark's file sink, which writes the ``raw`` table, doesn't support deletes. Use the ``raw_by_day`` stream
instead when completed days need to be moved out of the live table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from meteo_spark.functions.calendar import calendar_date
from meteo_spark.schemas import READING_COLUMNS
from meteo_spark.sources.messages import readings
from meteo_spark.sources.warehouse import Warehouse
from meteo_spark.streaming.replay import consume_archive
from meteo_spark.streaming.runner import EVERY_MINUTE, Trigger, start_foreach_batch

RAW_BY_DAY = "raw_by_day"
RAW_ARCHIVE = "raw_archive"

_POSITION_COLUMNS = ["shard_id", "message_offset"]
_PARTITION_COLUMNS = ["arrival_date"]


def start_raw_by_day(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Append each message's reading exactly once, with its shard and offset, to its arrival date partition."""
    arrival_date = calendar_date("arrived_at").alias("arrival_date")
    rows = readings(messages).select(
        *_POSITION_COLUMNS, "arrived_at", *READING_COLUMNS, arrival_date
    )
    for table in (RAW_BY_DAY, RAW_ARCHIVE):
        warehouse.create(table, rows.schema, _PARTITION_COLUMNS)
    return start_foreach_batch(
        rows,
        warehouse,
        RAW_BY_DAY,
        lambda batch, _: warehouse.append_missing(RAW_BY_DAY, batch, _POSITION_COLUMNS),
        trigger,
    )


def archive_finished_days(warehouse: Warehouse) -> None:
    """Move all but the latest day to the archive, in a few large files. The stream must be stopped first.

    A partition is truncated only after all its rows are archived, and rows already in the archive are
    skipped. An interrupted run is therefore safe to retry, and a later run moves late messages for archived days.
    """
    warehouse.recover(RAW_BY_DAY)
    live = warehouse.read(RAW_BY_DAY)
    finished_days = sorted(
        day for day, in live.select(*_PARTITION_COLUMNS).dropna().distinct().collect()
    )[:-1]
    if finished_days:
        warehouse.append_missing(
            RAW_ARCHIVE,
            live.filter(col("arrival_date") <= finished_days[-1]),
            _POSITION_COLUMNS,
        )
    for day in finished_days:
        warehouse.empty_partition(RAW_BY_DAY, arrival_date=day)


def read_all_raw_readings(warehouse: Warehouse) -> DataFrame:
    """Union the archive and live tables, with ``stored_in`` set to ``archive`` or ``raw`` respectively."""
    archived = warehouse.read(RAW_ARCHIVE).withColumn("stored_in", lit("archive"))
    return archived.union(
        warehouse.read(RAW_BY_DAY).withColumn("stored_in", lit("raw"))
    )


def run_archive_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic, archive the completed days, and report where each message is stored."""
    warehouse = consume_archive(spark, data_dir, start_raw_by_day)
    archive_finished_days(warehouse)
    output_columns = (
        "arrival_date",
        "stored_in",
        "location_name",
        "last_updated",
        "temp_c",
    )
    return read_all_raw_readings(warehouse).select(*_POSITION_COLUMNS, *output_columns)
