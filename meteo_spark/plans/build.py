"""Batch entry point: load a delivery, then rebuild the summary tables used by the reports."""

import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from meteo_spark.operators.joins import full_outer_join_all
from meteo_spark.plans.adhoc import register_table_views
from meteo_spark.plans.history import (
    HISTORY,
    append_delivery,
    reload_cities,
    create_scratch_history,
)
from meteo_spark.plans.summaries import (
    REPORT_TABLES,
    rebuild_summary,
    refresh_summary,
    report_totals,
    affected_days,
)
from meteo_spark.sources.csv_files import delivered_rows
from meteo_spark.sources.datasets import read_csv_lines
from meteo_spark.sources.warehouse import Warehouse
from meteo_spark.storage import scratch_scope

log = logging.getLogger(__name__)

Load = Callable[[Warehouse, DataFrame], None]


@dataclass(frozen=True)
class StageResult:
    """Result of one build stage, with status ``succeeded``, ``failed`` or ``skipped``."""

    stage: str
    status: str
    seconds: float = 0.0
    error: Exception | None = None


class BuildFailed(RuntimeError):
    """Raised when at least one build stage fails. ``stages`` holds the result of every stage."""

    def __init__(self, stages: Sequence[StageResult]):
        super().__init__(
            ", ".join(f"{result.stage} {result.status}" for result in stages)
        )
        self.stages = list(stages)


def _run_stage(stage: str, stage_fn: Callable[[], object]) -> StageResult:
    start_time = time.monotonic()
    try:
        stage_fn()
    except Exception as error:
        log.exception("stage %s failed", stage)
        return StageResult(stage, "failed", time.monotonic() - start_time, error)
    result = StageResult(stage, "succeeded", time.monotonic() - start_time)
    log.info("stage %s succeeded in %.1f s", stage, result.seconds)
    return result


def _update_report_tables(
    warehouse: Warehouse, touched: DataFrame | None
) -> list[StageResult]:
    """Update the summaries concurrently, as they are independent. Full rebuilds share one scan of the history."""
    history = warehouse.read(HISTORY)
    update_fn = (
        rebuild_summary
        if touched is None
        else partial(refresh_summary, touched=touched)
    )
    with scratch_scope(), ThreadPoolExecutor(len(REPORT_TABLES)) as pool:
        try:
            source_df = report_totals(history) if touched is None else history
        except Exception as error:
            log.exception("reading the history for the summaries failed")
            return [StageResult(name, "failed", error=error) for name in REPORT_TABLES]
        futures = []
        for name in REPORT_TABLES:
            run_in_parent_job_group = inheritable_thread_target(warehouse.spark)(
                _run_stage
            )
            futures.append(
                pool.submit(
                    run_in_parent_job_group,
                    name,
                    partial(update_fn, warehouse, name, source_df),
                )
            )
    return [future.result() for future in futures]


def build_warehouse(
    warehouse: Warehouse,
    delivery_df: DataFrame,
    load: Load = append_delivery,
    incremental: bool = False,
) -> list[StageResult]:
    """Load the delivered rows into table ``data``, then replace ``winter``, ``wind`` and ``cloudy_season``.

    ``incremental`` recomputes only the days and years affected by the delivery, avoiding a full scan of
    the history. It requires the summaries to be up to date before the load.

    Every stage is logged. A failed load skips the summaries; a failed summary doesn't block the
    others. Either failure raises :class:`BuildFailed`, and the call is safe to retry.
    """
    if incremental and load is reload_cities:
        raise ValueError(
            "a reload also removes days that the delivery doesn't touch, so it needs a full rebuild"
        )
    stages = [_run_stage("load", partial(load, warehouse, delivery_df))]
    if stages[0].error:
        stages += [StageResult(name, "skipped") for name in REPORT_TABLES]
    else:
        stages += _update_report_tables(
            warehouse, affected_days(delivery_df) if incremental else None
        )
    errors = [result.error for result in stages if result.error]
    if errors:
        raise BuildFailed(stages) from errors[0]
    return stages


def yearly_overview(warehouse: Warehouse) -> DataFrame:
    """Return metrics from all four tables per city and year, for validating a build."""
    keys = ["city", "year"]
    row_counts = warehouse.read(HISTORY).groupBy(*keys).agg(count("*").alias("n_rows"))
    winter = warehouse.read("winter").filter(col("winter") == 1)
    wind = (
        warehouse.read("wind")
        .groupBy(*keys)
        .agg(
            count("*").alias("wind_days"),
            F.max("avg_wind_speed_10m_kmh").alias("max_daily_wind_kmh"),
        )
    )
    winter_means = winter.select(
        *keys, col("avg_temperature").alias("winter_avg_temperature")
    )
    return full_outer_join_all(
        [row_counts, winter_means, wind, warehouse.read("cloudy_season")], keys
    )


def run_build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered files to the history, rebuild its three summaries, and return a yearly overview."""
    warehouse = create_scratch_history(spark, data_dir)
    build_warehouse(warehouse, delivered_rows(read_csv_lines(spark, data_dir)))
    register_table_views(warehouse)
    return yearly_overview(warehouse)


def run_refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered files to an up-to-date warehouse and refresh its summaries incrementally."""
    warehouse = create_scratch_history(spark, data_dir)
    for name in REPORT_TABLES:
        rebuild_summary(warehouse, name, warehouse.read(HISTORY))
    build_warehouse(
        warehouse, delivered_rows(read_csv_lines(spark, data_dir)), incremental=True
    )
    return yearly_overview(warehouse)
