"""Event-time window aggregations.

The output tables are change logs: each micro-batch appends the windows it updated, tagged with its ``batch_id``,
so dashboards can show a window while it is still open. :func:`get_current_rows` returns the current state.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    max_by,
    percentile_approx,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from meteo_spark.functions.calendar import as_instant, as_wall_clock, period_start
from meteo_spark.operators.rows import filter_not_null
from meteo_spark.sources.messages import timed_readings
from meteo_spark.sources.warehouse import Warehouse
from meteo_spark.storage import kept_for_reuse
from meteo_spark.streaming.replay import HALF_DAY_HOURS, consume_archive, replay_archive
from meteo_spark.streaming.runner import (
    EVERY_MINUTE,
    Trigger,
    require_checkpoint,
    start_foreach_batch,
    disable_state_row_tracking,
)

# Default window duration, slide interval and watermark delay for the live windows.
WINDOW_SIZE = "1 hour"
WINDOW_SLIDE = "15 minutes"
LATENESS = "10 minutes"

# Spark's watermark starts at 1970, so event times are shifted forward by 2,000 years (a whole number of weeks).
_CLOCK_SHIFT = "INTERVAL 730485 DAYS"

WINDOW_KEY = ("location_name", "window_start", "window_end")

TEMPERATURE_LOG = "temperature_log"
COUNTED_PRECIPITATION = "counted_precipitation"
WINDOW_OVERVIEW = "window_overview"
GUST_PERCENTILES = "gust_percentiles"
FEED_VOLUME = "feed_volume"


class WindowMetric(NamedTuple):
    """A metric that applies an aggregate ``function`` to a reading ``field`` and outputs column ``name``."""

    name: str
    function: str
    field: str

    def aggregate(self) -> Column:
        """Return the aggregate expression, aliased to ``name``."""
        return call_function(self.function, self.field).alias(self.name)


WINDOW_TABLES = {
    "avg_temp": WindowMetric("avg_temp_c", "avg", "temp_c"),
    "max_wind": WindowMetric("max_wind_kph", "max", "wind_kph"),
    "total_prec": WindowMetric("total_precip_mm", "sum", "precip_mm"),
}


def aggregate_by_window(
    readings: DataFrame,
    *aggregates: Column,
    keys: Sequence[str] = ("location_name",),
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    lateness: str | None = LATENESS,
) -> DataFrame:
    """Aggregate by key and ``event_time`` window, from ``window_start`` (inclusive) to ``window_end`` (exclusive).

    In a stream, a window closes once the maximum event time across all keys is ``lateness`` past its end.
    Its state is then evicted, and a late reading only contributes to windows that are still open.
    With ``lateness=None`` there is no watermark and windows never close.
    """
    shifted = readings.withColumn(
        "instant", as_instant(col("event_time") + expr(_CLOCK_SHIFT))
    )
    if lateness is not None:
        shifted = shifted.withWatermark("instant", lateness)
    windows = shifted.groupBy(*keys, window("instant", size, slide)).agg(*aggregates)
    bounds = {
        f"window_{bound}": as_wall_clock(f"window.{bound}") - expr(_CLOCK_SHIFT)
        for bound in ("start", "end")
    }
    return windows.withColumns(bounds).drop("window")


def start_change_log(
    updates: DataFrame, warehouse: Warehouse, table: str, trigger: Trigger
) -> StreamingQuery:
    """Append each batch's new or updated rows to ``table``."""
    require_checkpoint(warehouse, table, table)
    warehouse.create_log(table, updates.schema)
    return start_foreach_batch(
        updates, warehouse, table, partial(warehouse.write_batch, table), trigger
    )


def get_latest_versions(log: DataFrame, keys: Sequence[str] = WINDOW_KEY) -> DataFrame:
    """Return the row with the highest ``batch_id`` for each key in a change log."""
    columns = log.drop("batch_day").columns
    latest_values = (
        max_by(column, "batch_id").alias(column)
        for column in columns
        if column not in keys
    )
    return log.groupBy(*keys).agg(*latest_values).select(*columns)


def get_current_rows(log: DataFrame, keys: Sequence[str] = WINDOW_KEY) -> DataFrame:
    """Return the current state of a change log: :func:`get_latest_versions` without ``batch_id``."""
    return get_latest_versions(log, keys).drop("batch_id")


def start_window_tables(
    messages: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = EVERY_MINUTE,
    tables: Sequence[str] = tuple(WINDOW_TABLES),
) -> StreamingQuery:
    """Maintain the given ``WINDOW_TABLES`` with a single pass over the topic and a shared state store."""
    query_name = "-".join(tables)
    metrics = [WINDOW_TABLES[table] for table in tables]
    readings = timed_readings(messages, *(metric.field for metric in metrics))
    updates = aggregate_by_window(readings, *(metric.aggregate() for metric in metrics))
    if len(tables) == 1:
        return start_change_log(updates, warehouse, query_name, trigger)

    def select_table_columns(table: str, df: DataFrame) -> DataFrame:
        return df.select(
            "location_name", WINDOW_TABLES[table].name, "window_start", "window_end"
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with kept_for_reuse(batch):
            for table in tables:
                warehouse.write_batch(
                    table, select_table_columns(table, batch), batch_id
                )

    for table in tables:
        require_checkpoint(warehouse, query_name, table)
        warehouse.create_log(table, select_table_columns(table, updates).schema)
    return start_foreach_batch(updates, warehouse, query_name, write_batch, trigger)


def start_window_overview(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain all three window metrics and the reading count in a single table."""
    metrics = WINDOW_TABLES.values()
    readings = timed_readings(messages, *(metric.field for metric in metrics))
    updates = aggregate_by_window(
        readings,
        count("*").alias("n_readings"),
        *(metric.aggregate() for metric in metrics),
    )
    return start_change_log(updates, warehouse, WINDOW_OVERVIEW, trigger)


def start_temperature_log(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger
) -> StreamingQuery:
    """Log every version of each temperature window, with the arrival time of its latest reading.

    There is no watermark, so late readings are kept and state grows without bound. Use this only for replays.
    """
    updates = aggregate_by_window(
        timed_readings(messages, "temp_c"),
        F.max("arrived_at").alias("last_arrival"),
        count("*").alias("n_readings"),
        WINDOW_TABLES["avg_temp"].aggregate(),
        lateness=None,
    )
    with disable_state_row_tracking(warehouse.spark):
        return start_change_log(updates, warehouse, TEMPERATURE_LOG, trigger)


def start_counted_precipitation(
    messages: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = EVERY_MINUTE,
    lateness: str = LATENESS,
) -> StreamingQuery:
    """Maintain each window's precipitation total and the count of readings that arrived before it closed."""
    aggregates = count("*").alias("n_readings"), WINDOW_TABLES["total_prec"].aggregate()
    updates = aggregate_by_window(
        timed_readings(messages, "precip_mm"), *aggregates, lateness=lateness
    )
    with disable_state_row_tracking(warehouse.spark):
        return start_change_log(updates, warehouse, COUNTED_PRECIPITATION, trigger)


def start_gust_percentiles(
    messages: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = EVERY_MINUTE,
    accuracy: int = 1000,
) -> StreamingQuery:
    """Maintain approximate p50 and p95 gusts per region and clock hour, with relative rank error ``1 / accuracy``."""
    hourly_gusts = aggregate_by_window(
        filter_not_null(
            timed_readings(messages, "country", "region", "gust_kph"), "gust_kph"
        ),
        count("*").alias("n_values"),
        percentile_approx("gust_kph", [0.5, 0.95], accuracy).alias("p"),
        keys=("country", "region"),
        slide=WINDOW_SIZE,
    )
    percentiles = "p[0] AS p50", "p[1] AS p95"
    updates = hourly_gusts.selectExpr(
        "country", "region", "window_start AS hour_start", "n_values", *percentiles
    )
    return start_change_log(updates, warehouse, GUST_PERCENTILES, trigger)


def start_feed_volume(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Store each batch's message count per shard and arrival hour, for :func:`shard_volumes`.

    The query is stateless and has no watermark, so a shard is counted however far it lags behind the others.
    """

    def count_messages(batch: DataFrame) -> DataFrame:
        by_shard_hour = batch.groupBy(
            "shard_id", period_start("arrived_at").alias("hour_start")
        )
        return by_shard_hour.agg(count("*").alias("n_messages"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        warehouse.write_batch(FEED_VOLUME, count_messages(batch), batch_id)

    require_checkpoint(warehouse, FEED_VOLUME, FEED_VOLUME)
    warehouse.create_log(FEED_VOLUME, count_messages(messages).schema)
    return start_foreach_batch(
        messages.select("shard_id", "arrived_at"),
        warehouse,
        FEED_VOLUME,
        write_batch,
        trigger,
    )


def shard_volumes(warehouse: Warehouse) -> DataFrame:
    """Return the message count per shard and arrival hour, which makes stalled shards easy to spot."""
    return (
        warehouse.read(FEED_VOLUME)
        .groupBy("shard_id", "hour_start")
        .agg(F.sum("n_messages").alias("n_messages"))
    )


def _run_window_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    warehouse = consume_archive(
        spark, data_dir, partial(start_window_tables, tables=[table])
    )
    return get_current_rows(warehouse.read(table))


def run_stream_avg_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into ``avg_temp``: mean temperature per location and one-hour sliding window."""
    return _run_window_table(spark, data_dir, "avg_temp")


def run_stream_max_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into ``max_wind``: maximum wind speed per location and one-hour sliding window."""
    return _run_window_table(spark, data_dir, "max_wind")


def run_stream_total_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into ``total_prec``: total precipitation per location and one-hour sliding window."""
    return _run_window_table(spark, data_dir, "total_prec")


def run_stream_window_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into one table with all three metrics per location and one-hour sliding window."""
    warehouse = consume_archive(spark, data_dir, start_window_overview)
    return get_current_rows(warehouse.read(WINDOW_OVERVIEW))


def run_stream_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in 12-hour batches and return every version of the temperature windows."""
    warehouse = replay_archive(spark, data_dir, start_temperature_log)
    return warehouse.read(TEMPERATURE_LOG).select(
        *WINDOW_KEY,
        period_start("last_arrival", HALF_DAY_HOURS).alias("batch_start"),
        "n_readings",
        "avg_temp_c",
        (
            col("batch_id") == F.max("batch_id").over(Window.partitionBy(*WINDOW_KEY))
        ).alias("is_latest"),
    )


def run_stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in 12-hour batches and return the precipitation windows after the watermark drops late data."""
    warehouse = replay_archive(spark, data_dir, start_counted_precipitation)
    return get_current_rows(warehouse.read(COUNTED_PRECIPITATION)).select(
        *WINDOW_KEY, "n_readings", "total_precip_mm"
    )


def run_stream_gust_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return approximate p50 and p95 gust speeds per region and hour."""
    warehouse = consume_archive(spark, data_dir, start_gust_percentiles)
    return get_current_rows(
        warehouse.read(GUST_PERCENTILES), ["country", "region", "hour_start"]
    )


def run_stream_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the message count per shard and arrival hour."""
    return shard_volumes(consume_archive(spark, data_dir, start_feed_volume))
