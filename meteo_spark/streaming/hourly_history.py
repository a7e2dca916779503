"""Hourly history seeded from the archive, with missing hours filled in from the live feed.

Archived hours are partitioned by year and never rewritten. Live hours are partitioned by
day to limit how much data each batch rewrites.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, trunc, try_divide
from pyspark.sql.streaming import StreamingQuery

from meteo_spark.functions.calendar import calendar_date, hour_number_to_timestamp
from meteo_spark.operators.joins import broadcast_if_small
from meteo_spark.operators.periods import aggregate_by_hour
from meteo_spark.sources.datasets import read_cities, read_observations
from meteo_spark.sources.messages import city_codes, located_readings
from meteo_spark.sources.warehouse import Warehouse
from meteo_spark.storage import kept_for_reuse
from meteo_spark.streaming.replay import consume_archive
from meteo_spark.streaming.runner import (
    EVERY_MINUTE,
    Trigger,
    require_checkpoint,
    start_foreach_batch,
)

HOURLY_HISTORY = "hourly_history"

# Maps each archive measure to the corresponding field of a live reading.
_LIVE_FIELDS = {
    "temperature_2m_c": "temp_c",
    "wind_speed_10m_kmh": "wind_kph",
    "precipitation_mm": "precip_mm",
}

_HOUR_KEY = ["city", "hour_start"]
_PARTITION_COLUMNS = ["origin", "period"]


def _add_partition_columns(hourly: DataFrame, origin: str) -> DataFrame:
    date = calendar_date("hour_start")
    period = trunc(date, "year") if origin == "archive" else date
    return hourly.withColumns({"origin": lit(origin), "period": period})


def _aggregate_hourly(df: DataFrame, origin: str, batch_id: int | None) -> DataFrame:
    """Compute hourly means along with their non-null counts, so that they can be updated incrementally."""
    means = (avg(measure).alias(measure) for measure in _LIVE_FIELDS)
    counts = (count(measure).alias(f"n_{measure}") for measure in _LIVE_FIELDS)
    hourly = aggregate_by_hour(df, count("*").alias("n_rows"), *means, *counts)
    extra_columns = {
        "hour_start": hour_number_to_timestamp("hour"),
        "batch_id": lit(batch_id).cast("bigint"),
    }
    return _add_partition_columns(
        hourly.withColumns(extra_columns).drop("hour"), origin
    )


def _weighted_mean(measure: str) -> Column:
    return try_divide(
        F.sum(col(measure) * col(f"n_{measure}")), F.sum(f"n_{measure}")
    ).alias(measure)


def seed_hourly_history(warehouse: Warehouse, observations: DataFrame) -> None:
    """Create the table from the archive's hourly means if it doesn't exist."""
    if not warehouse.exists(HOURLY_HISTORY):
        warehouse.replace(
            HOURLY_HISTORY,
            _aggregate_hourly(observations, "archive", None),
            _PARTITION_COLUMNS,
        )


def store_live_hours(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch into the hourly aggregates, skipping archived hours and hours that already include it."""

    def merge_aggregates(existing: DataFrame, updates: DataFrame) -> DataFrame:
        unapplied = updates.join(
            existing.filter(col("batch_id") >= batch_id), _HOUR_KEY, "left_anti"
        )
        counts = (
            F.sum(name).alias(name)
            for name in ("n_rows", *(f"n_{measure}" for measure in _LIVE_FIELDS))
        )
        by_hour = existing.unionByName(unapplied).groupBy(
            *_HOUR_KEY, *_PARTITION_COLUMNS
        )
        return by_hour.agg(
            *counts,
            *map(_weighted_mean, _LIVE_FIELDS),
            F.max("batch_id").alias("batch_id"),
        )

    with kept_for_reuse(_aggregate_hourly(batch, "live", batch_id)) as live_hours:
        archived_hours = warehouse.read_around(
            HOURLY_HISTORY, _add_partition_columns(live_hours, "archive")
        )
        warehouse.merge(
            HOURLY_HISTORY,
            live_hours.join(archived_hours, _HOUR_KEY, "left_anti"),
            merge_aggregates,
        )


def start_hourly_history(
    messages: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = EVERY_MINUTE,
    *,
    cities: DataFrame,
) -> StreamingQuery:
    """Merge readings for the given ``cities`` into the seeded table, no matter how late they arrive."""
    warehouse.require(HOURLY_HISTORY)
    require_checkpoint(warehouse, HOURLY_HISTORY, HOURLY_HISTORY)
    city_lookup = broadcast_if_small(city_codes(cities))
    matched = located_readings(messages, *_LIVE_FIELDS.values()).join(
        city_lookup, "location_name"
    )
    measures = (col(field).alias(measure) for measure, field in _LIVE_FIELDS.items())
    observations = matched.select("city", col("event_time").alias("time"), *measures)
    return start_foreach_batch(
        observations,
        warehouse,
        HOURLY_HISTORY,
        partial(store_live_hours, warehouse),
        trigger,
    )


def hourly_history(warehouse: Warehouse) -> DataFrame:
    """Return the ``origin``, row count and means for each city and hour."""
    return warehouse.read(HOURLY_HISTORY).select(
        *_HOUR_KEY, "origin", "n_rows", *_LIVE_FIELDS
    )


def run_stream_hourly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the archive by hour, fill in missing hours from the topic, and return the table."""
    warehouse = Warehouse.scratch(spark)
    seed_hourly_history(warehouse, read_observations(spark, data_dir))
    consume_archive(
        spark,
        data_dir,
        partial(start_hourly_history, cities=read_cities(spark, data_dir)),
        warehouse,
    )
    return hourly_history(warehouse)
