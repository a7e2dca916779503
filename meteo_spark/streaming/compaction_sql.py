"""Reference DuckDB SQL for :mod:`meteo_spark.streaming.compaction`, which must preserve the change log's windows."""

from meteo_spark.streaming.windows_sql import STREAM_LATE_DATA

COMPACT_WINDOW_LOG = STREAM_LATE_DATA
