"""Starting streams that write to the warehouse, and watching over them.

Every stream keeps a checkpoint with its tables, so starting it again resumes where it stopped.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meteo_spark.session import runs_on_one_machine, temporary_settings
from meteo_spark.sources.warehouse import Warehouse

Trigger = Mapping[str, Any]

EVERY_MINUTE: Trigger = {"processingTime": "1 minute"}
AS_FAST_AS_POSSIBLE: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW: Trigger = {"availableNow": True}

_SETTINGS = {
    # No stream here chains stateful operators. Disabling chaining makes Spark close windows using the
    # watermark from all previous batches, instead of applying it one batch late.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # Updates are written as they happen, so a no-data micro-batch would have nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# On a local disk, Spark's default checkpoint writer spawns several processes per file, and its
# checksums duplicate the ones that Hadoop already writes.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_TRACK_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)


def disable_state_row_tracking(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable RocksDB row counting for streams started in the ``with`` block, unless the session enables it.

    The count is only used for the ``numRowsTotal`` progress metric, and costs a lookup per row written or removed.
    """
    return temporary_settings(
        spark,
        {_TRACK_STATE_ROWS_SETTING: spark.conf.get(_TRACK_STATE_ROWS_SETTING, "false")},
    )


def _settings_for(warehouse: Warehouse) -> dict[str, str]:
    spark = warehouse.spark
    if not runs_on_one_machine(spark):
        # Default to RocksDB: catching up on a large backlog can open more windows than fit in memory.
        return {
            **_SETTINGS,
            _STATE_STORE_SETTING: spark.conf.get(
                _STATE_STORE_SETTING, _ROCKSDB_PROVIDER
            ),
        }
    # Each state partition writes files in every batch, and Spark never coalesces these partitions.
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    disk_settings = (
        _LOCAL_DISK_SETTINGS if str(warehouse.folder).startswith("file:") else {}
    )
    return {
        **_SETTINGS,
        **disk_settings,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }


def _start_query(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, trigger: Trigger
) -> StreamingQuery:
    writer = writer.queryName(f"{warehouse.database}.{name}").trigger(**trigger)
    with temporary_settings(warehouse.spark, _settings_for(warehouse)):
        return writer.start(checkpointLocation=str(warehouse.checkpoint(name)))


def start_appending(
    rows: DataFrame, warehouse: Warehouse, table: str, trigger: Trigger
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics, using Spark's transactional file sink."""
    warehouse.create(table, rows.schema)
    writer = rows.writeStream.format("parquet").option(
        "path", str(warehouse.folder / table)
    )
    return _start_query(writer, warehouse, table, trigger)


def start_foreach_batch(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``write_batch``, which must be idempotent."""
    return _start_query(
        rows.writeStream.outputMode("update").foreachBatch(write_batch),
        warehouse,
        name,
        trigger,
    )


def start_incremental_merge(
    rows: DataFrame,
    warehouse: Warehouse,
    table: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    trigger: Trigger,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Maintain ``table`` as the result of ``merge_fn`` over all input, by merging each batch into the existing rows.

    ``merge_fn`` must accept its own output and ignore duplicates (like ``max``), and must not combine rows across
    partitions. The result is then unaffected by ordering, late data and replays, and Spark holds no state.
    """

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        warehouse.merge(
            table,
            merge_fn(batch),
            lambda existing, updates: merge_fn(existing.unionByName(updates)),
        )

    warehouse.create(table, merge_fn(rows).schema, partition_by)
    return start_foreach_batch(rows, warehouse, table, merge_batch, trigger)


def require_checkpoint(warehouse: Warehouse, name: str, table: str) -> None:
    """Raise if the table contains batch IDs but the stream has no checkpoint, since IDs would restart from 0."""
    if warehouse.checkpoint(name).exists() or not warehouse.has_files(table):
        return
    if not warehouse.read(table).filter("batch_id IS NOT NULL").isEmpty():
        raise ValueError(
            f"table {table} holds batches, but there is no checkpoint {warehouse.checkpoint(name)}"
        )


class StreamGroup:
    """Streaming queries with a shared lifecycle. If one fails to start, those already started are stopped."""

    def __init__(self, *start_fns: Callable[[], "StreamingQuery | StreamGroup"]):
        self.queries: list[StreamingQuery] = []
        with ExitStack() as on_failure:
            on_failure.callback(self.stop)
            for start_fn in start_fns:
                stream = start_fn()
                self.queries += (
                    stream.queries if isinstance(stream, StreamGroup) else [stream]
                )
            on_failure.pop_all()

    def await_termination(self) -> None:
        """Block until all streams terminate. If one fails, stop the others and raise its error."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all streams, preserving their checkpoints."""
        for query in self.queries:
            query.stop()
