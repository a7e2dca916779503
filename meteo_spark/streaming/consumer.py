"""Live consumer that starts streams by name from a single topic."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from meteo_spark.plans.analyses import CITIES
from meteo_spark.sources.topic import Topic
from meteo_spark.sources.warehouse import Warehouse
from meteo_spark.streaming import (
    alerts,
    boards,
    episodes,
    hourly_history,
    live,
    retention,
    row_tables,
    scoring,
    windows,
)
from meteo_spark.streaming.runner import EVERY_MINUTE, StreamGroup, Trigger

STREAMS = {
    "live_tables": live.start_live_tables,
    "message_archive": row_tables.start_message_archive,
    "batched_readings": row_tables.start_batched_readings,
    "raw_by_day": retention.start_raw_by_day,
    "quarantine": row_tables.start_quarantine,
    "distinct_readings": row_tables.start_distinct_readings,
    "window_overview": windows.start_window_overview,
    "gust_percentiles": windows.start_gust_percentiles,
    "feed_volume": windows.start_feed_volume,
    "current_conditions": boards.start_current_conditions,
    "windiest_locations": boards.start_windiest_locations,
    "rain_episodes": episodes.start_rain_episodes,
    "silence_watch": episodes.start_silence_watch,
    "pressure_alerts": alerts.start_pressure_alerts,
    "nowcasts": scoring.start_nowcasts,
}
STREAMS_WITH_CITIES = {
    "hourly_history": hourly_history.start_hourly_history,
    "temperature_anomalies": scoring.start_temperature_anomalies,
}


def consume_topic(
    topic: Topic,
    warehouse: Warehouse,
    stream_names: Sequence[str],
    trigger: Trigger = EVERY_MINUTE,
) -> StreamGroup:
    """Start the named streams. The topic's options, such as a batch size limit, apply to each stream."""
    messages = topic.subscribe(warehouse.spark)

    def start_stream(name: str) -> StreamingQuery | StreamGroup:
        if name in STREAMS_WITH_CITIES:
            return STREAMS_WITH_CITIES[name](
                messages, warehouse, trigger, cities=warehouse.read(CITIES)
            )
        return STREAMS[name](messages, warehouse, trigger)

    return StreamGroup(*(partial(start_stream, name) for name in stream_names))
