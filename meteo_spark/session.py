"""Spark session creation and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for this package's jobs.

    If ``master`` is omitted, it comes from ``spark-submit`` or Spark's defaults. The jobs need no
    special settings, but rely on adaptive query execution (AQE) to split skewed joins and writes.
    """
    builder = SparkSession.builder.appName("meteo-spark").config(
        "spark.sql.adaptive.enabled", "true"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share this machine's disk and cores."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings inside the ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
