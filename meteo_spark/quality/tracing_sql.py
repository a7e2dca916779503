"""DuckDB reference queries over the input tables for :mod:`meteo_spark.quality.tracing`."""

from meteo_spark.schemas import CSV_COLUMNS, UNUSED_CSV_COLUMNS
from meteo_spark.sources.csv_files_sql import DATA_LINES, DELIVERED, cell
from meteo_spark.sources.messages_sql import READING_LIST, READINGS

_CELLS = ", ".join(
    f"nullif({cell(column.header)}, '') AS {column.name}" for column in CSV_COLUMNS
)

NAMED_CELLS = f"WITH {DATA_LINES} SELECT file_id, line_no, {_CELLS} FROM data_lines"

LOADED_CELLS = (
    f"SELECT * EXCLUDE ({', '.join(UNUSED_CSV_COLUMNS)}) FROM ({NAMED_CELLS})"
)

DELIVERED_ROWS = f"WITH {DELIVERED} FROM delivered"

MESSAGE_PARTS = f"""
WITH {READINGS}
SELECT shard_id, message_offset, document IS NOT NULL AS is_object,
       json_type(document, '$.location') IS NOT DISTINCT FROM 'OBJECT' AS has_location,
       json_type(document, '$.current') IS NOT DISTINCT FROM 'OBJECT' AS has_current,
       json_type(document, '$.current.condition') IS NOT DISTINCT FROM 'OBJECT' AS has_condition
FROM documents"""

FLAT_READINGS = (
    f"WITH {READINGS} SELECT shard_id, message_offset, {READING_LIST} FROM readings"
)

EVENT_TIMES = f"WITH {READINGS} SELECT shard_id, message_offset, location_name, arrived_at, event_time FROM readings"
