"""Read city CSV files as text lines and parse them into typed observations.

Files differ in their columns and column order. Spark's CSV reader applies the first file's schema to
every file in a scan, so deliveries are read as text instead, and each line is joined to its own
file's header. A single scan can then handle any number of files and layouts, and large files are
still split across tasks.

A ``lines`` DataFrame has the columns ``file_id``, ``line_no``, ``city``, ``delivered_at`` and ``line_text``.
A physical file's ID combines its path, size and modification time, so a new delivery may reuse a file name.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    count,
    expr,
    from_csv,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    trim,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from meteo_spark.functions.calendar import as_wall_clock
from meteo_spark.functions.text import mask_non_numeric, parse_archive_time
from meteo_spark.operators.joins import broadcast_if_small, null_safe_join
from meteo_spark.operators.rows import with_column_evaluated_once
from meteo_spark.schemas import (
    CSV_COLUMNS,
    LOADED_COLUMNS,
    MEASURES,
    OBSERVATION_COLUMNS,
    UNUSED_CSV_COLUMNS,
    CsvColumn,
)
from meteo_spark.session import temporary_settings
from meteo_spark.storage import materialize

HEADER_NAMES = {column.header: column.name for column in CSV_COLUMNS}
PROVENANCE = ("file_id", "line_no", "delivered_at")


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: str | None = None
) -> DataFrame:
    """Read well-formed CSV files with identical headers. Types are inferred unless ``schema`` is provided."""
    with temporary_settings(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        return spark.read.csv(
            paths,
            schema=schema,
            header=True,
            inferSchema=schema is None,
            enforceSchema=False,
        )


def with_city(rows: DataFrame, city: str | Column) -> DataFrame:
    """Add the ``city`` column, which the source files don't include."""
    return rows.withColumn("city", lit(city))


def _file_id() -> Column:
    version_cols = F.col("_metadata.file_size"), unix_millis(
        "_metadata.file_modification_time"
    )
    return concat_ws(
        "#", "_metadata.file_path", *(col.cast("string") for col in version_cols)
    ).alias("file_id")


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``file_id`` of every file in a directory, without opening the files."""
    return spark.read.load(directory, "binaryFile", recursiveFileLookup=True).select(
        _file_id()
    )


def _text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    return reader.text(path, recursiveFileLookup=True).select(
        _file_id(),
        F.col("_metadata.file_block_start").alias("block_start"),
        as_wall_clock("_metadata.file_modification_time").alias("delivered_at"),
        F.col("value").alias("line_text"),
    )


def read_inbox_text(
    reader: DataFrameReader | DataStreamReader, inbox: str
) -> DataFrame:
    """Read all files under the ``city=<code>`` directories of ``inbox`` as raw text for :func:`number_lines`."""
    raw_lines = _text_lines(reader, inbox).filter(F.col("file_id").contains("/city="))
    return with_city(
        raw_lines, substring_index(substring_index("file_id", "/city=", -1), "/", 1)
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Assign per-file line numbers to raw lines, which must still be in read order.

    Each task numbers the file block it reads; a per-block offset then gives the line number in the file.
    """
    indexed = materialize(
        raw_lines.withColumn("position", monotonically_increasing_id())
    )
    blocks = indexed.groupBy("file_id", "block_start").agg(
        F.max("position").alias("last"), count("*").alias("size")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_id").orderBy("block_start")
    )
    block_offsets = blocks.select(
        "file_id", "block_start", (last_line_no - F.col("last")).alias("shift")
    )
    return indexed.join(
        broadcast_if_small(block_offsets), ["file_id", "block_start"]
    ).select(
        "file_id",
        (F.col("position") + F.col("shift")).alias("line_no"),
        "city",
        "delivered_at",
        "line_text",
    )


def read_inbox(
    spark: SparkSession, inbox: str, file_ids: Sequence[str] | None = None
) -> DataFrame:
    """Read numbered lines from the files under the ``city=<code>`` directories of ``inbox``.

    If ``file_ids`` is provided, only those files are opened.
    """
    raw_lines = read_inbox_text(spark.read, inbox)
    return number_lines(
        raw_lines
        if file_ids is None
        else raw_lines.filter(F.col("file_id").isin(list(file_ids)))
    )


def read_city_files(
    spark: SparkSession, city_paths: Iterable[tuple[str, str]]
) -> DataFrame:
    """Read numbered lines from (city code, path) pairs. A path may be a file, directory or glob pattern."""
    city_dfs = (
        with_city(_text_lines(spark.read, path), city) for city, path in city_paths
    )
    return number_lines(reduce(DataFrame.unionByName, city_dfs))


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as raw ``header_text`` and as a ``headers`` array."""
    return lines.filter(F.col("line_no") == 1).select(
        "file_id",
        F.col("line_text").alias("header_text"),
        split("line_text", ",").alias("headers"),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Filter out blank and header lines, and add each file's column layout.

    ``n_headers`` is the file's column count. ``positions`` holds the cell index of each of ``CSV_COLUMNS``,
    or -1 if it is missing; it is null if the file has exactly these columns in canonical order.
    """
    expected_headers = split(lit(",".join(HEADER_NAMES)), ",")
    positions = transform(
        expected_headers,
        lambda header: (array_position("headers", header) - 1).cast("int"),
    )
    layouts = file_headers(lines).select(
        "file_id",
        "header_text",
        size("headers").alias("n_headers"),
        when(F.col("headers") != expected_headers, positions).alias("positions"),
    )
    non_blank = lines.filter((F.col("line_no") > 1) & (trim("line_text") != ""))
    with_layout = null_safe_join(
        non_blank, broadcast_if_small(layouts), ["file_id"], "left"
    )
    return with_layout.filter(
        ~F.col("line_text").eqNullSafe(F.col("header_text"))
    ).drop("header_text")


def _with_cells(
    lines: DataFrame, text: Column, schema: str, options: Mapping[str, str]
) -> DataFrame:
    """Put the cells of each data line's ``text`` in canonical order and parse them with a single schema."""
    needs_reorder = F.col("positions").isNotNull()
    split_lines = with_column_evaluated_once(
        data_lines(lines), "cells", when(needs_reorder, split(text, ","))
    )
    reordered = expr(
        "array_join(transform(positions, position -> get(cells, position)), ',', '')"
    )
    truncated = substring_index(text, ",", len(CSV_COLUMNS))
    # Use empty cells for files without a header: on null input, from_csv would repeat the previous row.
    canonical_text = (
        when(needs_reorder, reordered)
        .when(F.col("n_headers").isNotNull(), truncated)
        .otherwise(",")
    )
    record = from_csv(canonical_text, schema, {"quote": "", **options})
    return with_column_evaluated_once(split_lines, "record", record).select(
        *lines.columns, "n_headers", "record.*"
    )


def cells_by_header(lines: DataFrame) -> DataFrame:
    """Parse data lines into one string column per known header. Missing or empty cells become null."""
    trimmed = regexp_replace(trim("line_text"), "(?<! ) ++(?=,)|(?<=,) +", "")
    return _with_cells(
        lines, trimmed, ", ".join(f"`{header}` string" for header in HEADER_NAMES), {}
    )


def values_by_header(lines: DataFrame) -> DataFrame:
    """Like :func:`cells_by_header`, but parse measures as numbers; ``NaN`` and unparseable values become null.

    ``flawed`` is the corrupt record column. It is null if the line has the expected cell count and all of
    its measures are parseable or missing.
    """
    fields = (
        f"`{column.header}` {column.type if column.name in MEASURES else 'string'}"
        for column in CSV_COLUMNS
    )
    options = {
        "ignoreLeadingWhiteSpace": "true",
        "ignoreTrailingWhiteSpace": "true",
        "nullValue": "NaN",
        "columnNameOfCorruptRecord": "flawed",
    }
    return _with_cells(
        lines,
        mask_non_numeric("line_text"),
        ", ".join([*fields, "flawed string"]),
        options,
    )


def normalize_headers(
    rows: DataFrame, header_to_name: Mapping[str, str] = HEADER_NAMES
) -> DataFrame:
    """Rename known CSV headers to their normalized column names, leaving other columns unchanged."""
    return rows.toDF(*(header_to_name.get(column, column) for column in rows.columns))


def drop_unused_columns(rows: DataFrame) -> DataFrame:
    """Drop the CSV columns that are not stored in the history table."""
    return rows.drop(*UNUSED_CSV_COLUMNS)


def with_declared_types(rows: DataFrame) -> DataFrame:
    """Cast the time and measure columns to their declared types. Missing or unparseable values become null."""
    dtypes = dict(rows.dtypes)

    def cast_column(column: CsvColumn) -> Column:
        if column.name not in dtypes:
            return lit(None).cast(column.type)
        if dtypes[column.name] != "string":
            return F.col(column.name).try_cast(column.type)
        text = nullif(trim(column.name), lit("NaN"))
        return (
            parse_archive_time(text)
            if column.name == "time"
            else mask_non_numeric(text).try_cast(column.type)
        )

    columns_to_cast = (
        column for column in LOADED_COLUMNS if dtypes.get(column.name) != column.type
    )
    return rows.withColumns(
        {column.name: cast_column(column) for column in columns_to_cast}
    )


def prepare_observations(rows: DataFrame, city: str | None = None) -> DataFrame:
    """Convert raw CSV columns to the history table's schema, adding ``city`` if provided."""
    typed = (
        rows.transform(normalize_headers)
        .transform(drop_unused_columns)
        .transform(with_declared_types)
    )
    return typed if city is None else with_city(typed, city)


def delivered_rows(lines: DataFrame) -> DataFrame:
    """Parse each data line into an observation with its provenance columns."""
    return prepare_observations(values_by_header(lines)).select(
        *OBSERVATION_COLUMNS, *PROVENANCE
    )
