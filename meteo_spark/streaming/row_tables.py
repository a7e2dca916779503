"""Tables with one row per message or reading: raw, processed, quarantined and deduplicated."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    hour,
    lit,
    octet_length,
    row_number,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from meteo_spark.functions.calendar import calendar_date
from meteo_spark.functions.text import parse_live_time
from meteo_spark.schemas import READING_COLUMNS
from meteo_spark.sources.messages import (
    ARRIVAL_ORDER,
    flatten_reading,
    located_readings,
    parse_messages,
    readings,
)
from meteo_spark.sources.warehouse import Warehouse
from meteo_spark.streaming.replay import consume_archive
from meteo_spark.streaming.runner import (
    EVERY_MINUTE,
    StreamGroup,
    Trigger,
    start_appending,
    start_foreach_batch,
)
from meteo_spark.streaming.windows import start_change_log

RAW = "raw"
PROCESSED = "processed"
MESSAGE_ARCHIVE = "message_archive"
READING_LOG = "reading_log"
BATCHED_READINGS = "batched_readings"
ACCEPTED_READINGS = "accepted_readings"
QUARANTINED_MESSAGES = "quarantined_messages"
DISTINCT_READINGS = "distinct_readings"

_POSITION_COLUMNS = ("shard_id", "message_offset")
_READING_KEY = ["location_name", "event_time"]


def parse_raw_readings(messages: DataFrame) -> DataFrame:
    """Parse all 33 fields of each message. A message that isn't a valid JSON object becomes a row of nulls."""
    return readings(messages).select(*READING_COLUMNS)


def to_processed_readings(raw_readings: DataFrame) -> DataFrame:
    """Drop the condition icon and code from raw readings."""
    return raw_readings.drop("condition_icon", "condition_code")


def start_raw(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Flatten each message and append it to the ``raw`` table."""
    return start_appending(parse_raw_readings(messages), warehouse, RAW, trigger)


def start_processed(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Flatten each message and append it to the ``processed`` table, without the condition icon and code."""
    return start_appending(
        to_processed_readings(parse_raw_readings(messages)),
        warehouse,
        PROCESSED,
        trigger,
    )


def start_message_archive(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Archive every message unparsed, for audits and replays beyond the topic's retention period."""
    return start_appending(messages, warehouse, MESSAGE_ARCHIVE, trigger)


def start_reading_log(
    messages: DataFrame,
    warehouse: Warehouse,
    run_no: int,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Append each reading with its shard, offset and the number of the run that wrote it.

    The table is used to verify that a restart, such as for an upgrade, neither lost nor duplicated messages.
    """
    log_rows = readings(messages).select(
        *_POSITION_COLUMNS, lit(run_no).alias("run_no"), *READING_COLUMNS
    )
    return start_appending(log_rows, warehouse, READING_LOG, trigger)


def start_batched_readings(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Append each reading with its shard, offset and ``batch_id``, to track progress through a backlog."""
    log_rows = readings(messages).select(*_POSITION_COLUMNS, *READING_COLUMNS)
    return start_change_log(log_rows, warehouse, BATCHED_READINGS, trigger)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Return each message with its parsed reading and a quarantine ``reason``, which is null if it is valid.

    The reasons, in order of precedence, are ``empty``, ``not_json``, ``no_location`` and ``bad_time``.
    """
    value_bytes = coalesce(octet_length("message_value"), lit(0)).cast("bigint")
    reason = (
        when(value_bytes == 0, "empty")
        .when(col("reading").isNull(), "not_json")
        .when(col("reading.location.name").isNull(), "no_location")
        .when(parse_live_time("reading.current.last_updated").isNull(), "bad_time")
    )
    return flatten_reading(
        parse_messages(messages).withColumns(
            {"value_bytes": value_bytes, "reason": reason}
        )
    )


def start_quarantine(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamGroup:
    """Append valid readings to one table, and invalid messages with their raw payload to a quarantine table."""
    validated = validate_messages(messages)
    is_valid = col("reason").isNull()
    accepted = validated.filter(is_valid).select(*_POSITION_COLUMNS, *READING_COLUMNS)
    quarantined = validated.filter(~is_valid).select(
        *messages.columns, "reason", "value_bytes"
    )
    return StreamGroup(
        partial(start_appending, accepted, warehouse, ACCEPTED_READINGS, trigger),
        partial(start_appending, quarantined, warehouse, QUARANTINED_MESSAGES, trigger),
    )


def store_distinct_readings(warehouse: Warehouse, batch: DataFrame) -> None:
    """Deduplicate ``batch``, keeping the earliest arrival, and append the readings not yet in the table."""
    arrival_rank = row_number().over(
        Window.partitionBy(*_READING_KEY).orderBy(*ARRIVAL_ORDER)
    )
    deduplicated = (
        batch.withColumn("copy_no", arrival_rank)
        .filter(col("copy_no") == 1)
        .drop("copy_no")
    )
    warehouse.append_missing(DISTINCT_READINGS, deduplicated, _READING_KEY)


def start_distinct_readings(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Store one reading per location and event time, no matter how often or how late it arrives.

    A watermark would let late duplicates through, and without one Spark's state would grow unbounded.
    Instead, each batch is deduplicated against the matching date partitions of the target table.
    """
    valid_readings = located_readings(messages, *READING_COLUMNS).drop("message_value")
    with_date = valid_readings.withColumn("event_date", calendar_date("event_time"))
    warehouse.create(DISTINCT_READINGS, with_date.schema, ["event_date"])
    return start_foreach_batch(
        with_date,
        warehouse,
        DISTINCT_READINGS,
        lambda batch, _: store_distinct_readings(warehouse, batch),
        trigger,
    )


def daily_summary(warehouse: Warehouse) -> DataFrame:
    """Aggregate the deduplicated readings by location and day.

    Unlike the sums in ``total_prec``, precipitation here is the actual amount: each reading reports the
    total for the past hour, so readings are averaged per clock hour before the hours are summed.
    """
    group_keys = ["location_name", "event_date"]
    extremes = {
        "min_temp_c": (F.min, "temp_c"),
        "max_temp_c": (F.max, "temp_c"),
        "max_gust_kph": (F.max, "gust_kph"),
    }
    hourly = (
        warehouse.read(DISTINCT_READINGS)
        .groupBy(*group_keys, hour("event_time"))
        .agg(
            avg("precip_mm").alias("amount"),
            *(agg_fn(field).alias(name) for name, (agg_fn, field) in extremes.items()),
        )
    )
    return hourly.groupBy(*group_keys).agg(
        count("*").alias("n_hours"),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in extremes.items()),
        F.sum("amount").alias("precipitation_mm"),
    )


def run_stream_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into the ``raw`` table, and return that table."""
    warehouse = consume_archive(spark, data_dir, start_raw)
    return warehouse.read(RAW)


def run_stream_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into the ``processed`` table, and return that table."""
    warehouse = consume_archive(spark, data_dir, start_processed)
    return warehouse.read(PROCESSED)


def run_stream_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic from the earliest offset, and return each shard's message count, offset range and size."""
    warehouse = consume_archive(spark, data_dir, start_message_archive)
    by_shard = warehouse.read(MESSAGE_ARCHIVE).groupBy("shard_id")
    return by_shard.agg(
        count("*").alias("n_messages"),
        F.min("message_offset").alias("first_offset"),
        F.max("message_offset").alias("last_offset"),
        F.sum(octet_length("message_value")).alias("value_bytes"),
    )


def run_stream_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic's messages, and return the quarantined ones with their reason."""
    warehouse = consume_archive(spark, data_dir, start_quarantine)
    return warehouse.read(QUARANTINED_MESSAGES).select(
        *_POSITION_COLUMNS, "message_key", "reason", "value_bytes"
    )


def run_stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the topic's readings, and return their main measures."""
    warehouse = consume_archive(spark, data_dir, start_distinct_readings)
    return warehouse.read(DISTINCT_READINGS).select(
        *_READING_KEY, *_POSITION_COLUMNS, "temp_c", "wind_kph", "precip_mm"
    )


def run_stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic, and return each location's daily extremes and actual precipitation."""
    return daily_summary(consume_archive(spark, data_dir, start_distinct_readings))
