"""DuckDB reference queries over the input tables for :mod:`meteo_spark.quality.deliveries`."""

from meteo_spark.plans.history_sql import LATEST_DELIVERED
from meteo_spark.schemas import LOADED_COLUMNS, MEASURES
from meteo_spark.sources.csv_files_sql import DATA_LINES, cell, try_cast_sql

_KNOWN_HEADERS = ", ".join(
    f"('{column.header}', '{column.name}')" for column in LOADED_COLUMNS
)

_ANY_BAD_NUMBER = " OR ".join(
    f"({cell(column.header)} NOT IN ('', 'NaN') AND {try_cast_sql(cell(column.header), column.type)} IS NULL)"
    for column in LOADED_COLUMNS
    if column.name != "time"
)

CSV_SCHEMA_REPORT = f"""
WITH {DATA_LINES},
known (header, column_name) AS (VALUES {_KNOWN_HEADERS}),
named AS (SELECT file_id, generate_subscripts(headers, 1)::INT AS column_no, unnest(headers) AS header FROM headers),
cells AS (
    SELECT file_id, generate_subscripts(cells, 1) AS column_no, trim(unnest(cells), ' ') AS value FROM data_lines
),
found AS (
    SELECT file_id, column_no, count(*) AS n_values,
           CASE WHEN bool_and({try_cast_sql("value", "int")} IS NOT NULL) THEN 'int'
                WHEN bool_and(value = 'NaN' OR {try_cast_sql("value", "double")} IS NOT NULL) THEN 'double'
                WHEN bool_and({try_cast_sql("value", "timestamp_ntz")} IS NOT NULL) THEN 'timestamp' END AS inferred_type
    FROM cells WHERE value <> '' GROUP BY ALL
)
SELECT named.*, column_name, coalesce(n_values, 0) AS n_values, coalesce(inferred_type, 'string') AS inferred_type
FROM named LEFT JOIN known USING (header) LEFT JOIN found USING (file_id, column_no)"""

CSV_QUARANTINE = f"""
WITH {DATA_LINES}
SELECT file_id, line_no, city,
       CASE WHEN len(cells) IS DISTINCT FROM len(headers) THEN 'cell_count'
            WHEN {try_cast_sql(cell("time"), "timestamp_ntz")} IS NULL THEN 'bad_time'
            WHEN {_ANY_BAD_NUMBER} THEN 'bad_number' END AS reason,
       line_text
FROM data_lines WHERE reason IS NOT NULL"""

UPSERT_PREVIEW = f"""
WITH {LATEST_DELIVERED},
stored AS (SELECT city, time, list([{", ".join(MEASURES)}]) AS versions FROM observations GROUP BY ALL),
compared AS (
    SELECT file_id, city, versions, [{", ".join(MEASURES)}] AS own,
           len([version FOR version IN versions IF version IS NOT DISTINCT FROM own]) > 0 AS unchanged,
           list_max([list_count(version) FOR version IN versions]) > list_count(own) AS poorer
    FROM winners LEFT JOIN stored USING (city, time)
)
SELECT file_id, city, count(*) FILTER (versions IS NULL) AS n_new, count(*) FILTER (unchanged) AS n_unchanged,
       count(*) FILTER (NOT unchanged) AS n_revised, count(*) FILTER (poorer) AS n_poorer
FROM compared GROUP BY ALL"""
