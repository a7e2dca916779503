"""Run a streaming job over archived messages, either as a single batch or in arrival order.

A single batch backfills a new table. An ordered replay reproduces what the job would have written,
including its handling of late data, and is useful for testing a different lateness threshold.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meteo_spark.functions.calendar import hour_number
from meteo_spark.operators.series import block_id
from meteo_spark.sources.datasets import read_table, stream_messages
from meteo_spark.sources.warehouse import Warehouse
from meteo_spark.storage import scratch_folder
from meteo_spark.streaming.runner import (
    AVAILABLE_NOW,
    AS_FAST_AS_POSSIBLE,
    StreamGroup,
    Trigger,
)

HALF_DAY_HOURS = 12

StartJob = Callable[[DataFrame, Warehouse, Trigger], StreamingQuery | StreamGroup]


def replay(
    messages: DataFrame,
    warehouse: Warehouse,
    start_job: StartJob,
    batch_hours: int = HALF_DAY_HOURS,
) -> None:
    """Run the job with one micro-batch per non-empty ``batch_hours`` interval of ``arrived_at``.

    A single parallel write partitions the messages into one directory per batch. The directories are then
    moved one at a time into the job's source directory, so a batch may contain any number of files.
    """
    replay_dir = scratch_folder(warehouse.spark, "replay")
    staging_dir = replay_dir / "waiting"
    source_dir = replay_dir / "released"
    batched_messages = messages.withColumn(
        "batch", block_id(hour_number("arrived_at"), batch_hours)
    )
    batched_messages.write.partitionBy("batch").parquet(str(staging_dir))
    batch_dirs = [
        child for child in staging_dir.children() if child.name.startswith("batch=")
    ]

    source_dir.make_folder()
    stream = warehouse.spark.readStream.schema(messages.schema).parquet(
        str(source_dir), recursiveFileLookup=True
    )
    job = StreamGroup(partial(start_job, stream, warehouse, AS_FAST_AS_POSSIBLE))
    try:
        for batch_dir in sorted(
            batch_dirs, key=lambda child: int(child.name.removeprefix("batch="))
        ):
            batch_dir.move_to(source_dir / batch_dir.name)
            for query in job.queries:
                query.processAllAvailable()
    finally:
        job.stop()


def consume_archive(
    spark: SparkSession,
    data_dir: str,
    start_job: StartJob,
    warehouse: Warehouse | None = None,
) -> Warehouse:
    """Run the job over the messages in ``data_dir`` as one batch, writing to a scratch warehouse by default."""
    warehouse = warehouse or Warehouse.scratch(spark)
    StreamGroup(
        partial(start_job, stream_messages(spark, data_dir), warehouse, AVAILABLE_NOW)
    ).await_termination()
    return warehouse


def replay_archive(
    spark: SparkSession, data_dir: str, start_job: StartJob
) -> Warehouse:
    """Replay the messages in ``data_dir`` in 12-hour batches by arrival time, writing to a scratch warehouse."""
    warehouse = Warehouse.scratch(spark)
    replay(read_table(spark, data_dir, "topic_messages"), warehouse, start_job)
    return warehouse
