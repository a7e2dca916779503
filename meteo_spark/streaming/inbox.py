"""Streaming ingestion of city CSV files from a landing directory into the history."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meteo_spark.plans.history import append_delivery
from meteo_spark.sources.csv_files import delivered_rows, read_inbox_text, number_lines
from meteo_spark.sources.warehouse import Warehouse
from meteo_spark.storage import scratch_scope
from meteo_spark.streaming.runner import EVERY_MINUTE, Trigger, start_foreach_batch

# By default, Spark ignores files a week older than the newest one, and moving a file preserves its modification time.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "1000000d"}


def start_inbox(
    inbox_dir: str, warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Append each new file under ``<inbox_dir>/city=<code>/`` to the history, parsed using its own header.

    Files must appear atomically, so write them elsewhere and move them in. The checkpoint tracks
    processed files, and a batch that is replayed after a crash appends only the missing lines.
    Files are tracked by path, so give each delivery a unique name; only a batch load picks up a reused path.
    """

    def load_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            append_delivery(warehouse, delivered_rows(number_lines(batch)))

    text_stream = read_inbox_text(
        warehouse.spark.readStream.options(**_NO_FILE_AGE_LIMIT), inbox_dir
    )
    return start_foreach_batch(text_stream, warehouse, "inbox", load_batch, trigger)
