"""Reusable DuckDB CTEs and expressions for parsing delivered CSV lines."""

from meteo_spark.schemas import LOADED_COLUMNS

TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "timestamp_ntz": r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d",
}


def try_cast_sql(expr: str, type_name: str) -> str:
    """Build a SQL expression that casts the string ``expr`` to the given type, or returns null on failure."""
    cast_expr = (
        f"try_strptime({expr}, '%Y-%m-%dT%H:%M')"
        if type_name == "timestamp_ntz"
        else f"try_cast({expr} AS {type_name})"
    )
    return f"CASE WHEN regexp_full_match({expr}, '{TYPE_PATTERNS[type_name]}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def cell(header: str) -> str:
    """Build a SQL expression that extracts the trimmed cell for ``header`` from a ``data_lines`` row."""
    return f"trim(cells[list_position(headers, '{header}')], ' ')"


DATA_LINES = """
headers AS (
    SELECT file_id, line_text AS header_text, string_split(line_text, ',') AS headers
    FROM csv_lines WHERE line_no = 1
),
data_lines AS (
    SELECT csv_lines.*, headers.headers, string_split(line_text, ',') AS cells
    FROM csv_lines LEFT JOIN headers USING (file_id)
    WHERE line_no > 1 AND trim(line_text, ' ') <> '' AND line_text IS DISTINCT FROM header_text
)"""

_TYPED_CELLS = ", ".join(
    f'{try_cast_sql(cell(column.header), column.type)} AS "{column.name}"'
    for column in LOADED_COLUMNS
)

DELIVERED = f"""{DATA_LINES},
delivered AS (SELECT {_TYPED_CELLS}, city, file_id, line_no, delivered_at FROM data_lines)"""
