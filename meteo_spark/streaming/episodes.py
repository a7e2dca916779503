"""Sessionization of each location's feed into precipitation episodes and reporting gaps.

Spark's session windows emit a session only once it has closed, and drop data that arrives later. Here
open sessions must be visible and a late reading may bridge two of them, so they are merged into a
table instead. They are stored as spans split at midnight, with ``first`` and ``last`` as minute
numbers: a batch rewrites only the affected date partitions, and the spans are merged on read.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    flatten,
    lead,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from meteo_spark.functions.calendar import (
    calendar_date,
    minute_number,
    minute_number_to_timestamp,
)
from meteo_spark.operators.series import as_spans, merge_spans
from meteo_spark.sources.messages import located_readings
from meteo_spark.sources.warehouse import Warehouse
from meteo_spark.streaming.replay import consume_archive
from meteo_spark.streaming.runner import EVERY_MINUTE, Trigger, start_incremental_merge

WET_SPANS = "wet_spans"
ACTIVE_SPANS = "active_spans"

# The maximum gap within an episode, and the maximum gap before a location counts as inactive.
EPISODE_GAP_MINUTES = 30
INACTIVITY_GAP_MINUTES = 60

_LOCATION_DAY = ["location_name", "event_date"]


def _to_minute_spans(readings: DataFrame, *columns: str) -> DataFrame:
    with_date = readings.withColumn("event_date", calendar_date("event_time"))
    return as_spans(with_date, minute_number("event_time")).select(
        *_LOCATION_DAY, "first", "last", *columns
    )


def _merge_wet_spans(spans: DataFrame) -> DataFrame:
    """Merge wet spans. Each lists its wet ``minutes`` (at most one day's worth) so that duplicates count once."""
    peak_precip = F.max("precip_mm").alias("precip_mm")
    distinct_spans = spans.groupBy(*_LOCATION_DAY, "first", "last", "minutes").agg(
        peak_precip
    )
    minutes = array_distinct(flatten(collect_list("minutes"))).alias("minutes")
    return merge_spans(
        distinct_spans, _LOCATION_DAY, EPISODE_GAP_MINUTES, minutes, peak_precip
    )


def start_rain_episodes(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain each location's precipitation spans for :func:`rain_episodes`."""
    wet_spans = _to_minute_spans(
        located_readings(messages, "precip_mm").filter(col("precip_mm") > 0),
        "precip_mm",
    )
    spans = wet_spans.withColumn("minutes", array("first"))
    return start_incremental_merge(
        spans, warehouse, WET_SPANS, _merge_wet_spans, trigger, ["event_date"]
    )


def rain_episodes(warehouse: Warehouse) -> DataFrame:
    """Return all episodes, including open ones, with their count of wet event times and peak precipitation."""
    episodes = merge_spans(
        warehouse.read(WET_SPANS).withColumn("n_times", size("minutes")),
        ["location_name"],
        EPISODE_GAP_MINUTES,
        F.sum("n_times").alias("n_times"),
        F.max("precip_mm").alias("peak_precip_mm"),
    )
    bounds = minute_number_to_timestamp("first").alias(
        "first_time"
    ), minute_number_to_timestamp("last").alias("last_time")
    return episodes.select("location_name", *bounds, "n_times", "peak_precip_mm")


def _merge_active_spans(spans: DataFrame) -> DataFrame:
    return merge_spans(spans.distinct(), _LOCATION_DAY, INACTIVITY_GAP_MINUTES)


def start_silence_watch(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain each location's spans of continuous reporting for :func:`silences`."""
    spans = _to_minute_spans(located_readings(messages))
    return start_incremental_merge(
        spans, warehouse, ACTIVE_SPANS, _merge_active_spans, trigger, ["event_date"]
    )


def silences(warehouse: Warehouse) -> DataFrame:
    """Return all reporting gaps. An ongoing gap has a null ``resumed_at`` and runs to the feed's latest event time."""
    spans = warehouse.read(ACTIVE_SPANS)
    with_next = spans.withColumn(
        "resumed",
        lead("first").over(Window.partitionBy("location_name").orderBy("first")),
    )
    gap_end = coalesce("resumed", spans.agg(F.max("last")).scalar())
    return with_next.select(
        "location_name",
        minute_number_to_timestamp("last").alias("last_seen"),
        minute_number_to_timestamp("resumed").alias("resumed_at"),
        (gap_end - col("last")).alias("silent_minutes"),
    ).filter(col("silent_minutes") > INACTIVITY_GAP_MINUTES)


def run_stream_rain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return each location's episodes of continuous precipitation."""
    warehouse = consume_archive(spark, data_dir, start_rain_episodes)
    return rain_episodes(warehouse)


def run_stream_silent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return each location's reporting gaps longer than an hour."""
    warehouse = consume_archive(spark, data_dir, start_silence_watch)
    return silences(warehouse)
