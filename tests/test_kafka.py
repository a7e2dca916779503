"""Check the calls KafkaTopic makes to Spark's Kafka connector. No broker is required."""

from unittest.mock import Mock, call

from meteo_spark.sources.topic import KafkaTopic

TOPIC = KafkaTopic("broker.example:9092", options={"kafka.client.id": "weather"})
COMMON_OPTIONS = {
    "kafka.bootstrap.servers": "broker.example:9092",
    "kafka.client.id": "weather",
}


def test_consumer_starts_from_earliest_offset(spark):
    session = Mock()
    TOPIC.subscribe(session)
    expected = (
        call.format("kafka")
        .options(**COMMON_OPTIONS, subscribe="raw", startingOffsets="earliest")
        .load()
    )
    session.readStream.assert_has_calls(expected.call_list())


def test_producer_appends_to_topic():
    records = Mock()
    TOPIC.publish(records)
    expected = (
        call.format("kafka")
        .mode("append")
        .options(**COMMON_OPTIONS, topic="raw")
        .save()
    )
    records.write.assert_has_calls(expected.call_list())
