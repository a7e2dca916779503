"""Parse JSON messages into flat readings and serialize polls as messages. Supports streaming and batch DataFrames."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    struct,
    to_json,
    try_parse_json,
    try_validate_utf8,
    when,
)

from meteo_spark.functions.text import parse_live_time
from meteo_spark.operators.rows import filter_not_null, with_column_evaluated_once
from meteo_spark.schemas import READING_COLUMNS, READING_FIELDS, nested_struct_ddl

ARRIVAL_ORDER = ("arrived_at", "shard_id", "message_offset")

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# The field name is randomized so that a message payload cannot spoof the sentinel.
_JSON_SENTINEL = f"seal_{secrets.token_hex(8)}"


def parse_messages(
    messages: DataFrame, columns: Sequence[str] = READING_COLUMNS
) -> DataFrame:
    """Add a ``reading`` struct with the nested fields for ``columns``, null unless the payload is a valid JSON object.

    A missing or mistyped field nulls only that field. Spark's parser is too lenient with malformed JSON:
    it stops at the first closing brace and returns partial results on syntax errors. The payload is
    therefore wrapped in an array and followed by a sentinel, which parses as the second element only if
    there is no truncation or trailing content. The few records flagged as corrupt are re-parsed strictly.
    """
    payload = try_validate_utf8(col("message_value").cast("string"))
    body_type = nested_struct_ddl(
        field for field in READING_FIELDS if field.name in columns
    )
    element_type = f"{body_type.removesuffix('>')}, {_JSON_SENTINEL}: boolean>"
    envelope_json = concat(
        lit(f'{{"{_JSON_SENTINEL}":['), payload, lit(f',{{"{_JSON_SENTINEL}":true}}]}}')
    )
    envelope = from_json(
        envelope_json,
        f"{_JSON_SENTINEL} array<{element_type}>, flawed string",
        _STRICT_JSON,
    )
    body, sentinel = (get(f"envelope.{_JSON_SENTINEL}", index) for index in (0, 1))
    corrupt_record = col("envelope.flawed")
    is_valid = sentinel[_JSON_SENTINEL] & (
        corrupt_record.isNull() | try_parse_json(corrupt_record).isNotNull()
    )
    parsed_df = with_column_evaluated_once(
        messages.withColumn("envelope", envelope), "reading", when(is_valid, body)
    )
    return parsed_df.withColumn(
        "reading", col("reading").dropFields(_JSON_SENTINEL)
    ).drop("envelope")


def flatten_reading(
    parsed_df: DataFrame, columns: Sequence[str] = READING_COLUMNS
) -> DataFrame:
    """Flatten the ``reading`` struct into one top-level column per leaf field."""
    leaf_exprs = (
        f"reading.{field.path} AS {field.name}"
        for field in READING_FIELDS
        if field.name in columns
    )
    return parsed_df.selectExpr("* EXCEPT (reading)", *leaf_exprs)


def readings(
    messages: DataFrame, columns: Sequence[str] = READING_COLUMNS
) -> DataFrame:
    """Return every message with the requested reading fields as columns. The parser skips all other fields."""
    return flatten_reading(parse_messages(messages, columns), columns)


def with_event_time(df: DataFrame) -> DataFrame:
    """Replace the ``last_updated`` string with a wall-clock ``event_time``, null if it cannot be parsed."""
    return with_column_evaluated_once(
        df, "event_time", parse_live_time("last_updated")
    ).drop("last_updated")


def timed_readings(messages: DataFrame, *columns: str) -> DataFrame:
    """Return readings with a non-null ``event_time``, including ``location_name`` and the requested fields."""
    return filter_not_null(
        with_event_time(
            readings(messages, ["location_name", "last_updated", *columns])
        ),
        "event_time",
    )


def located_readings(messages: DataFrame, *columns: str) -> DataFrame:
    """Return readings with a non-null ``location_name`` and ``event_time``, including the requested fields."""
    return filter_not_null(timed_readings(messages, *columns), "location_name")


def city_codes(cities: DataFrame) -> DataFrame:
    """Map each ``location_name`` to its ``city`` code. Duplicate names resolve to the lowest code."""
    return cities.groupBy("location_name").agg(F.min("city").alias("city"))


def poll_succeeded() -> Column:
    """Return a predicate for weather API calls that returned HTTP 200 with a non-null response."""
    return (col("status_code") == 200) & col("response").isNotNull()


def encode_messages(polls: DataFrame) -> DataFrame:
    """Serialize each successful poll as a Kafka record with ``key``, ``value`` and ``headers``.

    The key is a deterministic UUID derived from the poll's identifying columns, so a retried
    task sends the same keys and consumers can deduplicate.
    """
    digest = md5(concat_ws("|", "poll_id", "polled_at", "asked_name"))
    name_based_uuid = regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    poll_header = struct(
        lit("poll_id").alias("key"),
        col("poll_id").cast("string").cast("binary").alias("value"),
    )
    return polls.filter(poll_succeeded()).select(
        name_based_uuid.cast("binary").alias("key"),
        to_json("response").cast("binary").alias("value"),
        array(poll_header).alias("headers"),
    )
