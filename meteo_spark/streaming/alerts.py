"""Storm alerts based on pressure drops.

A stream-stream self-join would pair all readings of a high-volume location. Instead, readings are
aggregated to a min and max pressure per minute and compared over a rolling window per location.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from meteo_spark.functions.calendar import (
    calendar_date,
    minute_number,
    minute_number_to_timestamp,
)
from meteo_spark.operators.joins import null_safe_join
from meteo_spark.operators.ranking import MEAN_DECIMALS
from meteo_spark.operators.rows import filter_not_null
from meteo_spark.operators.series import with_rolling_aggregates
from meteo_spark.sources.messages import located_readings
from meteo_spark.sources.warehouse import Warehouse
from meteo_spark.storage import kept_for_reuse
from meteo_spark.streaming.replay import consume_archive
from meteo_spark.streaming.runner import EVERY_MINUTE, Trigger, start_foreach_batch

PRESSURES = "pressures"
PRESSURE_ALERTS = "pressure_alerts"

# Alert threshold: the minimum pressure drop (millibars) within the lookback window (minutes).
ALERT_DROP_MB = 4.0
ALERT_SPAN_MINUTES = 180

_MINUTE_KEY = ["location_name", "event_date", "minute"]
_PARTITION_COLUMNS = ["event_date"]


def _min_max_by_minute(pressures: DataFrame) -> DataFrame:
    return pressures.groupBy(*_MINUTE_KEY).agg(
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    )


def _detect_pressure_drops(pressures: DataFrame) -> DataFrame:
    aggs = {"highest_before": F.max("highest")}
    minute_df = _min_max_by_minute(pressures)
    rolling_df = with_rolling_aggregates(
        minute_df,
        aggs,
        ["location_name"],
        "minute",
        ALERT_SPAN_MINUTES,
        include_current=False,
    )
    drop_mb = F.round(col("highest_before") - col("lowest"), MEAN_DECIMALS)
    return rolling_df.filter(drop_mb >= ALERT_DROP_MB).select(
        "location_name",
        minute_number_to_timestamp("minute").alias("event_time"),
        drop_mb.alias("drop_mb"),
        "event_date",
    )


def _affected_dates(pressures: DataFrame) -> DataFrame:
    offsets = (-ALERT_SPAN_MINUTES, 0, ALERT_SPAN_MINUTES)
    dates = (
        calendar_date(minute_number_to_timestamp(col("minute") + offset))
        for offset in offsets
    )
    return pressures.select(explode(array(*dates)).alias("event_date"))


def _merge_max_drops(stored: DataFrame, found: DataFrame) -> DataFrame:
    grouped_alerts = stored.unionByName(found).groupBy(
        "location_name", "event_time", "event_date"
    )
    return grouped_alerts.agg(F.max("drop_mb").alias("drop_mb"))


def store_pressure_alerts(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Append a micro-batch's pressures and recompute alerts for the affected locations and time range.

    Late data can trigger an alert for a later event time. Duplicate rows do not affect the min or max.
    """
    with kept_for_reuse(_min_max_by_minute(batch_df)) as minute_df:
        warehouse.append(PRESSURES, minute_df)
        start, end = minute_df.agg(
            F.min("minute") - ALERT_SPAN_MINUTES, F.max("minute") + ALERT_SPAN_MINUTES
        ).first()
        history_df = warehouse.read_around(
            PRESSURES, _affected_dates(minute_df)
        ).filter(col("minute").between(start, end))
        affected_df = null_safe_join(
            history_df,
            minute_df.select("location_name").distinct(),
            ["location_name"],
            "left_semi",
        )
        warehouse.merge(
            PRESSURE_ALERTS, _detect_pressure_drops(affected_df), _merge_max_drops
        )


def start_pressure_alerts(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Start a query that records an alert for each location and event time with a sharp pressure drop."""
    pressures = filter_not_null(
        located_readings(messages, "pressure_mb"), "pressure_mb"
    ).select(
        "location_name",
        calendar_date("event_time").alias("event_date"),
        minute_number("event_time").alias("minute"),
        col("pressure_mb").alias("lowest"),
        col("pressure_mb").alias("highest"),
    )
    warehouse.create(PRESSURES, pressures.schema, _PARTITION_COLUMNS)
    warehouse.create(
        PRESSURE_ALERTS, _detect_pressure_drops(pressures).schema, _PARTITION_COLUMNS
    )
    return start_foreach_batch(
        pressures,
        warehouse,
        PRESSURE_ALERTS,
        lambda batch_df, _: store_pressure_alerts(warehouse, batch_df),
        trigger,
    )


def run_stream_pressure_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived topic and return alerts for pressure drops of at least 4 millibars within three hours."""
    warehouse = consume_archive(spark, data_dir, start_pressure_alerts)
    return warehouse.read(PRESSURE_ALERTS).drop("event_date")
