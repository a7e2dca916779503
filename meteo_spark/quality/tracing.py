"""Intermediate ingestion results for tracing a suspect value back to its source line or message."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meteo_spark.schemas import CSV_COLUMNS, READING_COLUMNS
from meteo_spark.sources.csv_files import (
    cells_by_header,
    delivered_rows,
    drop_unused_columns,
    normalize_headers,
)
from meteo_spark.sources.datasets import read_csv_lines, read_messages
from meteo_spark.sources.messages import parse_messages, readings, with_event_time

_POSITION = ("shard_id", "message_offset")


def run_named_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data line's cells as strings, with normalized column names."""
    cells = normalize_headers(cells_by_header(read_csv_lines(spark, data_dir)))
    return cells.select("file_id", "line_no", *(column.name for column in CSV_COLUMNS))


def run_loaded_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data line's cells, excluding columns that are not loaded."""
    return drop_unused_columns(run_named_cells(spark, data_dir))


def run_delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line into a typed row without writing anything."""
    return delivered_rows(read_csv_lines(spark, data_dir))


def run_message_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each message is a valid JSON object and which nested objects it contains."""
    flag_paths = {
        "is_object": "reading",
        "has_location": "reading.location",
        "has_current": "reading.current",
        "has_condition": "reading.current.condition",
    }
    parsed = parse_messages(read_messages(spark, data_dir))
    return parsed.select(
        *_POSITION,
        *(col(path).isNotNull().alias(name) for name, path in flag_paths.items())
    )


def run_flat_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's 33 flattened fields with its shard ID and offset."""
    return readings(read_messages(spark, data_dir)).select(*_POSITION, *READING_COLUMNS)


def run_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's event time alongside its arrival time."""
    timestamped = with_event_time(
        readings(read_messages(spark, data_dir), ["location_name", "last_updated"])
    )
    return timestamped.select(*_POSITION, "location_name", "arrived_at", "event_time")
