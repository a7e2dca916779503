"""Streaming entry point that populates the two row tables and the three window tables from one topic."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from meteo_spark.operators.joins import full_outer_join_all
from meteo_spark.sources.messages import with_event_time
from meteo_spark.sources.warehouse import Warehouse
from meteo_spark.streaming.publish import create_scratch_topic
from meteo_spark.streaming.replay import consume_archive
from meteo_spark.streaming.row_tables import PROCESSED, RAW, start_processed, start_raw
from meteo_spark.streaming.runner import (
    EVERY_MINUTE,
    AVAILABLE_NOW,
    StreamGroup,
    Trigger,
)
from meteo_spark.streaming.windows import (
    WINDOW_KEY,
    WINDOW_TABLES,
    get_current_rows,
    start_window_tables,
    aggregate_by_window,
)


def start_live_tables(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamGroup:
    """Start the streams that write ``raw``, ``processed``, ``avg_temp``, ``max_wind`` and ``total_prec``.

    The returned group stops all five together, and propagates the error if any of them fails.
    """
    start_fns = (start_raw, start_processed, start_window_tables)
    return StreamGroup(
        *(partial(start_fn, messages, warehouse, trigger) for start_fn in start_fns)
    )


def build_live_overview(warehouse: Warehouse) -> DataFrame:
    """Join each window's three metrics with its row counts from the ``raw`` and ``processed`` tables."""
    counts = (
        aggregate_by_window(
            with_event_time(warehouse.read(table)), count("*").alias(f"n_{table}")
        )
        for table in (RAW, PROCESSED)
    )
    return full_outer_join_all(
        [
            *counts,
            *(get_current_rows(warehouse.read(table)) for table in WINDOW_TABLES),
        ],
        WINDOW_KEY,
    )


def run_stream_live_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into all five live tables, and return a per-window overview."""
    warehouse = consume_archive(spark, data_dir, start_live_tables)
    return build_live_overview(warehouse)


def run_polls_to_live_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pending polls, consume them into the five live tables, and count rows per table and location."""
    warehouse = Warehouse.scratch(spark)
    start_live_tables(
        create_scratch_topic(spark, data_dir).subscribe(spark), warehouse, AVAILABLE_NOW
    ).await_termination()
    table_dfs = (
        warehouse.read(table).select(lit(table).alias("table_name"), "location_name")
        for table in (RAW, PROCESSED, *WINDOW_TABLES)
    )
    return (
        reduce(DataFrame.union, table_dfs)
        .groupBy("table_name", "location_name")
        .agg(count("*").alias("n_rows"))
    )
