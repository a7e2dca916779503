"""Score live temperatures against historical data: anomalies from climate normals and one-hour nowcasts."""

import json
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit, minute
from pyspark.sql.streaming import StreamingQuery

from meteo_spark.climate.temperature import TEMPERATURE, hourly_normals
from meteo_spark.functions.calendar import (
    HOURS_PER_DAY,
    minute_number,
    hour_number_to_timestamp,
    minute_number_to_timestamp,
)
from meteo_spark.operators.joins import broadcast_if_small
from meteo_spark.operators.periods import hourly_means
from meteo_spark.operators.ranking import MEAN_DECIMALS
from meteo_spark.operators.rows import filter_not_null
from meteo_spark.operators.series import with_previous_value
from meteo_spark.sources.datasets import read_cities, read_messages, read_observations
from meteo_spark.sources.messages import city_codes, located_readings, timed_readings
from meteo_spark.sources.warehouse import Warehouse
from meteo_spark.streaming.replay import consume_archive
from meteo_spark.streaming.runner import EVERY_MINUTE, Trigger, start_appending

NORMALS = "normals"
TEMPERATURE_ANOMALIES = "temperature_anomalies"
NOWCAST_MODEL = "nowcast_model"
NOWCASTS = "nowcasts"

# Shrink each mean temperature change toward zero by adding this many zero-change pseudo-observations.
_PRIOR_HOURS = 10

_OUTPUT_COLUMNS = (
    "shard_id",
    "message_offset",
    "location_name",
    "event_time",
    "temp_c",
)


def _live_temperatures(messages: DataFrame) -> DataFrame:
    return filter_not_null(located_readings(messages, "temp_c"), "temp_c").select(
        *_OUTPUT_COLUMNS
    )


def store_normals(warehouse: Warehouse, observations: DataFrame) -> None:
    """Store each city's mean temperature per calendar month and hour as a lookup table for the stream."""
    normals = hourly_normals(observations).selectExpr(
        "city", "month", "hour", "normal_temperature AS normal_c"
    )
    warehouse.replace(NORMALS, normals)


def start_temperature_anomalies(
    messages: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = EVERY_MINUTE,
    *,
    cities: DataFrame
) -> StreamingQuery:
    """Append each live temperature with the normal and anomaly for its city, month and hour, if available."""
    anomalies = (
        _live_temperatures(messages)
        .withColumns({"month": F.month("event_time"), "hour": F.hour("event_time")})
        .join(broadcast_if_small(city_codes(cities)), "location_name", "left")
        .join(
            broadcast_if_small(warehouse.read(NORMALS)),
            ["city", "month", "hour"],
            "left",
        )
        .select(*_OUTPUT_COLUMNS, "city", "normal_c")
        .withColumn(
            "anomaly_c", F.round(col("temp_c") - col("normal_c"), MEAN_DECIMALS)
        )
    )
    return start_appending(anomalies, warehouse, TEMPERATURE_ANOMALIES, trigger)


def train_nowcast(
    warehouse: Warehouse, observations: DataFrame, max_change_c: float = 8.0
) -> None:
    """Fit and store the diurnal cycle: the expected next-hour temperature change per calendar month and hour.

    The model is shared by all locations, so it also covers those with no history. Hour-to-hour changes
    larger than ``max_change_c`` are treated as sensor spikes and excluded from training.
    """
    change = col(TEMPERATURE) - col("previous")
    hourly_temps = with_previous_value(
        hourly_means(observations, TEMPERATURE), col(TEMPERATURE), ["city"], "hour"
    )
    previous_hour = hour_number_to_timestamp(col("hour") - 1)
    model = (
        hourly_temps.filter(F.abs(change) <= max_change_c)
        .groupBy(
            F.month(previous_hour).alias("month"), F.hour(previous_hour).alias("hour")
        )
        .agg((F.sum(change) / (count("*") + _PRIOR_HOURS)).alias("change_c"))
    )
    warehouse.replace(NOWCAST_MODEL, model)


def _expected_change(warehouse: Warehouse) -> Column:
    """Collect the stored model (at most 12 x 24 values) into an expression that interpolates it at ``event_time``."""
    changes = {
        (month, hour): change
        for month, hour, change in warehouse.read(NOWCAST_MODEL).collect()
    }
    cycles = [
        [changes.get((month, hour), 0.0) for hour in range(HOURS_PER_DAY)]
        for month in range(1, 13)
    ]
    cycle = from_json(lit(json.dumps(cycles)), "array<array<double>>")[
        F.month("event_time") - 1
    ]
    hour = F.hour("event_time")
    hour_fraction = minute("event_time") / 60
    return (1 - hour_fraction) * cycle[hour] + hour_fraction * cycle[
        (hour + 1) % HOURS_PER_DAY
    ]


def start_nowcasts(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Append each live temperature with ``forecast_c``, the stored model's one-hour-ahead forecast."""
    forecasts = _live_temperatures(messages).withColumn(
        "forecast_c", col("temp_c") + _expected_change(warehouse)
    )
    return start_appending(forecasts, warehouse, NOWCASTS, trigger)


def run_stream_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and compare each temperature with the normal for its city, month and hour."""
    warehouse = Warehouse.scratch(spark)
    store_normals(warehouse, read_observations(spark, data_dir))
    start_query = partial(
        start_temperature_anomalies, cities=read_cities(spark, data_dir)
    )
    return consume_archive(spark, data_dir, start_query, warehouse).read(
        TEMPERATURE_ANOMALIES
    )


def run_stream_temperature_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on observations that predate the feed, then forecast one hour ahead for each feed reading."""
    warehouse = Warehouse.scratch(spark)
    first_minute = (
        timed_readings(read_messages(spark, data_dir))
        .agg(minute_number(F.min("event_time")))
        .first()[0]
    )
    feed_start = minute_number_to_timestamp(lit(first_minute).cast("bigint"))
    train_nowcast(
        warehouse, read_observations(spark, data_dir).filter(col("time") < feed_start)
    )
    return consume_archive(spark, data_dir, start_nowcasts, warehouse).read(NOWCASTS)
