"""The live topic, backed by Kafka or by a directory of Parquet files when no broker is available.

Both backends store Kafka records and expose them as *messages* with the columns ``message_key``,
``message_value``, ``shard_id``, ``message_offset`` and ``arrived_at``.
"""

import re
import secrets
import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    timestamp_seconds,
)

from meteo_spark.functions.calendar import as_wall_clock, year_start
from meteo_spark.storage import SharedPath

_RECORD_SCHEMA = (
    "key binary, value binary, headers array<struct<key: string, value: binary>>, "
    "partition bigint, offset bigint, timestamp timestamp"
)

# Spark part file names contain the task's partition index and a per-task file counter.
_PART_FILE = re.compile(r"part-(\d+)-.*c(\d+)\.")


def records_to_messages(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert Kafka records to the message schema, passing through ``extra_columns``."""
    return records.select(
        col("key").cast("string").alias("message_key"),
        col("value").alias("message_value"),
        col("partition").cast("bigint").alias("shard_id"),
        col("offset").alias("message_offset"),
        as_wall_clock("timestamp").alias("arrived_at"),
        *extra_columns,
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` connector, which receives ``options`` unchanged."""

    servers: str
    name: str = "raw"
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, or resume from a checkpoint if one exists."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return records_to_messages(
            spark.readStream.format("kafka")
            .options(**{**options, **self.options})
            .load()
        )

    def publish(self, records: DataFrame) -> None:
        """Publish records (``key``, ``value``, ``headers``) with at-least-once delivery."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        records.write.format("kafka").mode("append").options(
            **{**options, **self.options}
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A directory-backed topic with at most ``file_messages`` messages per file.

    ``options`` are passed to Spark's file source. As with Kafka, ``maxOffsetsPerTrigger`` caps messages per batch.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    file_messages: int = 100_000

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the oldest file, or resume from a checkpoint if one exists."""
        options = {name.lower(): value for name, value in self.options.items()}
        if "maxoffsetspertrigger" in options:
            options["maxfilespertrigger"] = (
                int(options.pop("maxoffsetspertrigger")) // self.file_messages
            )
            if options["maxfilespertrigger"] < 1:
                raise ValueError(
                    f"a batch must have room for one file of {self.file_messages} messages"
                )
        SharedPath(spark, self.path).make_folder()
        return records_to_messages(
            spark.readStream.schema(_RECORD_SCHEMA)
            .options(**options)
            .parquet(self.path)
        )

    def restore(self, messages: DataFrame) -> None:
        """Restore archived messages with their original shards and offsets, preserving order within each shard."""
        epoch_seconds = (col("arrived_at") - year_start(1970)).cast("decimal(20, 6)")
        records = messages.select(
            col("message_key").cast("binary").alias("key"),
            col("message_value").alias("value"),
            col("shard_id").alias("partition"),
            col("message_offset").alias("offset"),
            timestamp_seconds(epoch_seconds).alias("timestamp"),
        )
        topic_dir = SharedPath(messages.sparkSession, self.path)
        staging_dir = topic_dir.new_folder("_restoring")
        writer = records.orderBy("offset", "partition").write.option(
            "maxRecordsPerFile", self.file_messages
        )
        writer.parquet(f"{staging_dir}/rows")
        matches = (
            (_PART_FILE.match(file.name), file)
            for file in (staging_dir / "rows").children()
        )
        part_files = {
            (int(match[1]), int(match[2])): file for match, file in matches if match
        }
        # The file source processes files in modification time order.
        for mtime_ms, part_id in enumerate(
            sorted(part_files), time.time_ns() // 1_000_000 - len(part_files)
        ):
            part_files[part_id].set_modified(mtime_ms)
            part_files[part_id].move_to(topic_dir / part_files[part_id].name)
        staging_dir.remove()

    def publish(self, records: DataFrame) -> None:
        """Append records (``key``, ``value``, ``headers``) to the topic.

        Each call writes to a new shard, which keeps offsets unique without coordination.
        """
        metadata_columns = {
            "partition": lit(secrets.randbits(62)).cast("bigint"),
            "offset": monotonically_increasing_id(),
            "timestamp": current_timestamp(),
        }
        writer = records.withColumns(metadata_columns).write.option(
            "maxRecordsPerFile", self.file_messages
        )
        writer.mode("append").parquet(self.path)

    def records(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far as a batch DataFrame."""
        return spark.read.schema(_RECORD_SCHEMA).parquet(self.path)


Topic = KafkaTopic | FolderTopic
