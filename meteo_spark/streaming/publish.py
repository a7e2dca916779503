"""Producer for the live feed: publishes weather API responses to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_from_entries

from meteo_spark.sources.datasets import read_polls
from meteo_spark.sources.messages import encode_messages, readings
from meteo_spark.sources.topic import FolderTopic, Topic, records_to_messages
from meteo_spark.storage import scratch_folder


def publish_readings(polls: DataFrame, topic: Topic) -> None:
    """Publish one JSON message per successful poll, even if the reading hasn't changed."""
    topic.publish(encode_messages(polls))


def create_scratch_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Create a topic in a scratch folder and publish the polls from ``data_dir`` to it."""
    topic = FolderTopic(str(scratch_folder(spark, "topic")))
    publish_readings(read_polls(spark, data_dir), topic)
    return topic


def run_publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the successful polls, and return each message as a consumer reads it back."""
    reading_fields = ["location_name", "last_updated", "temp_c"]
    messages = records_to_messages(
        create_scratch_topic(spark, data_dir).records(spark), "headers"
    )
    return readings(messages, reading_fields).select(
        map_from_entries("headers")["poll_id"]
        .cast("string")
        .cast("bigint")
        .alias("poll_id"),
        "message_key",
        col("message_value").cast("string").alias("message_value"),
        *reading_fields,
    )


def run_encoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the polls and return each message's key and value as strings, without publishing."""
    records = encode_messages(read_polls(spark, data_dir))
    return records.selectExpr(
        "cast(key AS string) AS message_key", "cast(value AS string) AS message_value"
    )
