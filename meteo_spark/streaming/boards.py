"""Small tables for the live dashboard, updated incrementally by each micro-batch.

Late data is always accepted, so there is no watermark. The target table is the only state:
each batch is reduced to its latest or top-ranked rows, which are then merged with the existing
rows. The merge is idempotent, so replaying a batch is safe.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct
from pyspark.sql.streaming import StreamingQuery

from meteo_spark.functions.calendar import calendar_date, period_start
from meteo_spark.operators.ranking import top_k
from meteo_spark.operators.rows import filter_not_null
from meteo_spark.sources.messages import ARRIVAL_ORDER, located_readings
from meteo_spark.sources.warehouse import Warehouse
from meteo_spark.streaming.replay import consume_archive
from meteo_spark.streaming.runner import EVERY_MINUTE, Trigger, start_incremental_merge

CURRENT_CONDITIONS = "current_conditions"
WINDIEST_LOCATIONS = "windiest_locations"

# Existing rows are not rebucketed, so changing the bucket count requires a new table.
_LOCATION_BUCKETS = 16
_CONDITIONS = (
    "temp_c",
    "wind_kph",
    "wind_dir",
    "precip_mm",
    "humidity",
    "condition_text",
)


def _get_latest_per_location(rows: DataFrame) -> DataFrame:
    latest_reading = F.max(struct("event_time", *ARRIVAL_ORDER, *_CONDITIONS)).alias(
        "newest"
    )
    return (
        rows.groupBy("location_name", "bucket")
        .agg(latest_reading)
        .select("location_name", "newest.*", "bucket")
    )


def start_current_conditions(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Start a query that maintains the latest reading per location by event time, breaking ties by latest arrival.

    The table is partitioned by a hash ``bucket`` of the location. Each batch overwrites only the affected
    buckets, after their new files are fully written, so the dashboard table is never deleted for a rewrite.
    """
    readings_df = located_readings(messages, *_CONDITIONS).select(
        "location_name", "event_time", *ARRIVAL_ORDER, *_CONDITIONS
    )
    readings_df = readings_df.withColumn(
        "bucket", pmod(F.hash("location_name"), lit(_LOCATION_BUCKETS))
    )
    return start_incremental_merge(
        readings_df,
        warehouse,
        CURRENT_CONDITIONS,
        _get_latest_per_location,
        trigger,
        ["bucket"],
    )


def start_windiest_locations(
    messages: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = EVERY_MINUTE,
    k: int = 3,
) -> StreamingQuery:
    """Start a query that maintains the top ``k`` locations by peak wind speed per clock hour, including ties.

    The top-k cutoff never decreases, so locations that fall below it can safely be discarded.
    """

    def get_top_locations(rows: DataFrame) -> DataFrame:
        hourly_groups = rows.groupBy("event_date", "hour_start", "location_name")
        hourly_max_df = hourly_groups.agg(F.max("max_wind_kph").alias("max_wind_kph"))
        return top_k(hourly_max_df, "wind_rank", "max_wind_kph", k, ["hour_start"])

    wind_df = filter_not_null(
        located_readings(messages, "wind_kph"), "wind_kph"
    ).select(
        calendar_date("event_time").alias("event_date"),
        period_start("event_time").alias("hour_start"),
        "location_name",
        col("wind_kph").alias("max_wind_kph"),
    )
    return start_incremental_merge(
        wind_df,
        warehouse,
        WINDIEST_LOCATIONS,
        get_top_locations,
        trigger,
        ["event_date"],
    )


def run_stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived topic and return the latest weather conditions for each location."""
    warehouse = consume_archive(spark, data_dir, start_current_conditions)
    return warehouse.read(CURRENT_CONDITIONS).drop(*ARRIVAL_ORDER, "bucket")


def run_stream_windiest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived topic and return the three windiest locations per hour."""
    warehouse = consume_archive(spark, data_dir, start_windiest_locations)
    return warehouse.read(WINDIEST_LOCATIONS).drop("event_date")
