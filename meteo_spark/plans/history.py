"""The history table (``data``) and its three load modes: append, reload and upsert.

The table is partitioned by city and year, so a load only touches the partitions affected by the
delivery. In addition to the observation and its ``year``, each row records its source
(``source_file``, ``line_no``) and how it was loaded (``origin``). All loads are idempotent and can be
rerun after either success or failure.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
)
from pyspark.sql.types import StructType

from meteo_spark.operators.joins import null_safe_join
from meteo_spark.operators.rows import filter_not_null
from meteo_spark.schemas import OBSERVATION_COLUMNS, OBSERVATIONS_SCHEMA
from meteo_spark.sources.csv_files import delivered_rows, list_files, read_inbox
from meteo_spark.sources.datasets import read_csv_lines, read_observations
from meteo_spark.sources.warehouse import Warehouse
from meteo_spark.storage import materialize

HISTORY = "data"
FINISHED_FILES = "finished_files"

_PARTITION_COLUMNS = ["city", "year"]
_STORED_SCHEMA = f"{OBSERVATIONS_SCHEMA}, source_file string, line_no bigint, origin string, year int"
_SOURCE_LINE_KEY = ["source_file", "line_no"]
_OBSERVATION_KEY = ["city", "time"]


def _to_stored_schema(df: DataFrame, origin: str) -> DataFrame:
    return df.selectExpr(
        *OBSERVATION_COLUMNS,
        "cast(file_id AS string) AS source_file",
        "cast(line_no AS bigint) AS line_no",
        f"'{origin}' AS origin",
        "year(time) AS year",
    )


def import_history(warehouse: Warehouse, observations: DataFrame) -> None:
    """Reinitialize the history from externally loaded observations (origin ``kept``)."""
    imported = observations.withColumns({"file_id": lit(None), "line_no": lit(None)})
    if warehouse.exists(FINISHED_FILES):
        warehouse.replace(FINISHED_FILES, warehouse.read(FINISHED_FILES).limit(0))
    warehouse.replace(HISTORY, _to_stored_schema(imported, "kept"), _PARTITION_COLUMNS)


def create_history(warehouse: Warehouse) -> None:
    """Create an empty history table if it doesn't exist. Called by every load."""
    warehouse.create(HISTORY, StructType.fromDDL(_STORED_SCHEMA), _PARTITION_COLUMNS)


def read_history(warehouse: Warehouse) -> DataFrame:
    """Read the stored observations without the load metadata columns."""
    return warehouse.read(HISTORY).select(*OBSERVATION_COLUMNS)


def append_delivery(warehouse: Warehouse, delivered: DataFrame) -> None:
    """Append the delivered rows whose source file and line number are not yet in the history.

    Loaded lines are looked up in the history itself, so this is safe even after a crash that left a file
    partially loaded. Identical rows from different lines are not deduplicated.
    A line whose row was later removed by a reload or upsert is treated as not loaded.
    """
    create_history(warehouse)
    warehouse.append_missing(
        HISTORY, _to_stored_schema(delivered, "appended"), _SOURCE_LINE_KEY
    )


@contextmanager
def unfinished_lines(warehouse: Warehouse, inbox: str) -> Iterator[DataFrame]:
    """Yield the lines of the unprocessed files in ``inbox``, and mark those files finished on success.

    Finished files aren't opened, so the read cost depends only on new files. If the ``with`` block fails,
    its files stay unfinished. The collected IDs are a subset of those Spark already lists to plan the scan.
    """
    files = list_files(warehouse.spark, inbox)
    warehouse.create(FINISHED_FILES, files.schema)
    pending_files = materialize(
        files.join(warehouse.read(FINISHED_FILES), "file_id", "left_anti")
    )
    yield read_inbox(
        warehouse.spark, inbox, [file_id for file_id, in pending_files.collect()]
    )
    warehouse.append(FINISHED_FILES, pending_files)


def reload_cities(warehouse: Warehouse, delivered: DataFrame) -> None:
    """Overwrite the full history of every city in the delivery, leaving other cities unchanged."""
    create_history(warehouse)
    warehouse.replace_partitions(HISTORY, _to_stored_schema(delivered, "reloaded"))


def deduplicate_delivered(delivered: DataFrame) -> DataFrame:
    """Keep the latest row per city and time, ordered by delivery time, then file ID, then line number."""
    newest_first = Window.partitionBy(*_OBSERVATION_KEY).orderBy(
        *map(desc, ("delivered_at", "file_id", "line_no"))
    )
    ranked = filter_not_null(delivered, "time").withColumn(
        "version", row_number().over(newest_first)
    )
    return ranked.filter(col("version") == 1).drop("version")


def upsert_delivery(warehouse: Warehouse, delivered: DataFrame) -> None:
    """Upsert corrections and new hours: the latest delivered row replaces all stored rows for its city and time."""

    def apply_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
        existing_keys = (
            existing.select(*_OBSERVATION_KEY)
            .distinct()
            .withColumn("outcome", lit("replaced"))
        )
        tagged = updates.join(existing_keys, _OBSERVATION_KEY, "left").withColumn(
            "origin", coalesce("outcome", "origin")
        )
        unchanged = null_safe_join(existing, updates, _OBSERVATION_KEY, "left_anti")
        return unchanged.unionByName(tagged.drop("outcome"))

    create_history(warehouse)
    warehouse.merge(
        HISTORY,
        _to_stored_schema(deduplicate_delivered(delivered), "inserted"),
        apply_updates,
    )


def inventory_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's row count, time range and mean temperature."""
    return [
        count("*").alias("n_rows"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        avg("temperature_2m_c").alias("avg_temperature"),
    ]


def create_scratch_history(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and seed its history from the ``observations`` table in ``data_dir``."""
    warehouse = Warehouse.scratch(spark)
    import_history(warehouse, read_observations(spark, data_dir))
    return warehouse


def run_load_city_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into an empty history, and return that table."""
    warehouse = Warehouse.scratch(spark)
    append_delivery(warehouse, delivered_rows(read_csv_lines(spark, data_dir)))
    return read_history(warehouse)


def run_history_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table, and summarize its contents by city and year."""
    return (
        create_scratch_history(spark, data_dir)
        .read(HISTORY)
        .groupBy("city", "year")
        .agg(*inventory_aggregates())
    )


def run_append_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered files to the stored history, and summarize existing and appended rows per city."""
    warehouse = create_scratch_history(spark, data_dir)
    append_delivery(warehouse, delivered_rows(read_csv_lines(spark, data_dir)))
    return (
        warehouse.read(HISTORY).groupBy("city", "origin").agg(*inventory_aggregates())
    )


def run_reload_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored history of the delivered cities, and summarize the result by city."""
    warehouse = create_scratch_history(spark, data_dir)
    reload_cities(warehouse, delivered_rows(read_csv_lines(spark, data_dir)))
    replaced = bool_or(col("origin") == "reloaded").alias("replaced")
    return (
        warehouse.read(HISTORY).groupBy("city").agg(replaced, *inventory_aggregates())
    )


def run_upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered corrections into the stored history, and return each row with its origin."""
    warehouse = create_scratch_history(spark, data_dir)
    upsert_delivery(warehouse, delivered_rows(read_csv_lines(spark, data_dir)))
    return warehouse.read(HISTORY).select(
        "city",
        "time",
        "temperature_2m_c",
        "precipitation_mm",
        "wind_speed_10m_kmh",
        "origin",
    )
