"""DuckDB CTEs that parse topic messages, for use in the ``WITH`` clause of other queries."""

from meteo_spark.schemas import READING_FIELDS, ReadingField

_JSON_TYPES = {
    "double": "'DOUBLE', 'BIGINT', 'UBIGINT'",
    "int": "'BIGINT', 'UBIGINT'",
    "bigint": "'BIGINT', 'UBIGINT'",
}


def _json_field_sql(field: ReadingField) -> str:
    value = f"json_extract_string(document, '$.{field.path}')"
    if field.type != "string":
        is_number = (
            f"json_type(document, '$.{field.path}') IN ({_JSON_TYPES[field.type]})"
        )
        value = f"CASE WHEN {is_number} THEN try_cast({value} AS {field.type}) END"
    return f'{value} AS "{field.name}"'


READING_LIST = ", ".join(f'"{field.name}"' for field in READING_FIELDS)

READINGS = rf"""
texts AS (SELECT *, try(decode(message_value)) AS text FROM topic_messages),
documents AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{{') THEN text END AS document FROM texts
),
leaves AS (SELECT *, {", ".join(map(_json_field_sql, READING_FIELDS))} FROM documents),
readings AS (
    SELECT *, CASE WHEN regexp_full_match(last_updated, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d')
                   THEN try_strptime(last_updated, '%Y-%m-%d %H:%M') END AS event_time
    FROM leaves
),
timed AS (SELECT * FROM readings WHERE event_time IS NOT NULL),
located AS (SELECT * FROM timed WHERE location_name IS NOT NULL)"""
