"""Helpers for building small input tables and comparing results."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from meteo_spark.schemas import LOADED_COLUMNS, READING_FIELDS
from meteo_spark.sources import datasets

_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
}
_TIME = _TYPES["timestamp_ntz"] = pa.timestamp("us")
_PATHS = {field.name: field.path for field in READING_FIELDS}


def nest_fields(**fields):
    """Convert flat reading fields to the weather API's nested structure."""
    document = {}
    for name, value in fields.items():
        *parents, leaf = _PATHS[name].split(".")
        node = document
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = value
    return document


def _to_struct_type(fields):
    return pa.struct(
        {
            name: _to_struct_type(spec) if isinstance(spec, dict) else spec
            for name, spec in fields.items()
        }
    )


SCHEMAS = {
    "cities": pa.schema(
        dict.fromkeys(("city", "location_name", "region_name", "country"), pa.string())
        | dict.fromkeys(("lat", "lon"), pa.float64())
    ),
    "observations": pa.schema(
        {
            **{column.name: _TYPES[column.type] for column in LOADED_COLUMNS},
            "city": pa.string(),
        }
    ),
    "csv_lines": pa.schema(
        {
            "file_id": "int64",
            "line_no": "int64",
            "city": "string",
            "delivered_at": _TIME,
            "line_text": "string",
        }
    ),
    "topic_messages": pa.schema(
        {
            "message_key": "string",
            "message_value": "binary",
            "shard_id": "int64",
            "message_offset": "int64",
            "arrived_at": _TIME,
        }
    ),
    "api_polls": pa.schema(
        {
            "poll_id": "int64",
            "polled_at": _TIME,
            "asked_name": "string",
            "status_code": "int32",
            "response": _to_struct_type(
                nest_fields(
                    **{field.name: _TYPES[field.type] for field in READING_FIELDS}
                )
            ),
        }
    ),
}


def at(time):
    """Parse an ISO string as a datetime; return any other value unchanged."""
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def hours_from(start, count, step=1):
    return [at(start) + timedelta(hours=step * index) for index in range(count)]


def observation(city, time, **measures):
    return {"city": city, "time": at(time), **measures}


def city(code, lat=None, lon=None, **details):
    return {
        "city": code,
        "location_name": f"Town {code}",
        "lat": lat,
        "lon": lon,
        **details,
    }


def csv_file(file_id, code, *lines, delivered_at="2025-02-01"):
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "city": code,
            "delivered_at": at(delivered_at),
            "line_text": text,
        }
        for line_no, text in enumerate(lines, 1)
    ]


def reading(name, last_updated, **fields):
    """Serialize a reading as a well-formed JSON message payload, in bytes."""
    return json.dumps(
        nest_fields(location_name=name, last_updated=last_updated, **fields)
    ).encode()


def messages(*payloads, arrived_at="2025-01-01", shard_id=0):
    """Build one topic row per payload, with arrival times one second apart."""
    return [
        {
            "message_key": f"key-{shard_id}-{offset}",
            "message_value": payload,
            "shard_id": shard_id,
            "message_offset": offset,
            "arrived_at": at(arrived_at) + timedelta(seconds=offset),
        }
        for offset, payload in enumerate(payloads)
    ]


def add_rows(data_dir, table, rows):
    """Append rows to an input table as a new Parquet file."""
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), SCHEMAS[table]),
        path / f"{len(list(path.iterdir()))}.parquet",
    )


def write_tables(data_dir, **tables):
    """Write all five input tables as three Parquet files each; omitted tables are empty."""
    for table in SCHEMAS:
        for part in range(3):
            add_rows(data_dir, table, list(tables.get(table, ()))[part::3])
    return str(data_dir)


def read_rows(data_dir, table):
    """Read an input table's rows in the format :func:`write_tables` accepts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_df(spark, table, rows):
    """Create a DataFrame from rows using an input table's schema."""
    return spark.createDataFrame(list(rows), datasets.TABLE_SCHEMAS[table])


def collect_tuples(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_order)


def run_sql(data_dir, query):
    """Return a DuckDB relation for a query over the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(query)


def _order(row):
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [
        (0,) if value is None else (1, round(value, 6))
        for value in row
        if isinstance(value, float | None)
    ]


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-9)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def assert_matches_sql(df, data_dir, query):
    """Assert that a DataFrame's column names, types and rows match DuckDB's result for the query."""
    expected = run_sql(data_dir, query)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, types, strict=True))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected.fetchall())
