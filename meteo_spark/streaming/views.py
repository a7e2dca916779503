"""Temporary SQL views for streaming results that are computed at read time."""

from functools import partial

from meteo_spark.sources.warehouse import Warehouse
from meteo_spark.streaming.compaction import current_windows
from meteo_spark.streaming.episodes import (
    ACTIVE_SPANS,
    WET_SPANS,
    rain_episodes,
    silences,
)
from meteo_spark.streaming.row_tables import DISTINCT_READINGS, daily_summary
from meteo_spark.streaming.windows import FEED_VOLUME, WINDOW_TABLES, shard_volumes

# Maps each view name to its source table and reader function.
LIVE_VIEWS = {
    "daily_summary": (DISTINCT_READINGS, daily_summary),
    "rain_episodes": (WET_SPANS, rain_episodes),
    "shard_volumes": (FEED_VOLUME, shard_volumes),
    "silences": (ACTIVE_SPANS, silences),
    **{
        f"{log}_current": (log, partial(current_windows, log=log))
        for log in WINDOW_TABLES
    },
}


def register_live_views(warehouse: Warehouse) -> None:
    """Register a temporary view for each entry in ``LIVE_VIEWS`` whose source table exists."""
    for view, (table, reader) in LIVE_VIEWS.items():
        if warehouse.exists(table):
            reader(warehouse).createOrReplaceTempView(view)
