"""Data quality checks for delivered CSV files before they are loaded."""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    count,
    count_if,
    create_map,
    expr,
    lit,
    octet_length,
    posexplode,
    replace,
    split,
    trim,
    when,
)

from meteo_spark.functions.text import mask_non_numeric, parse_archive_time
from meteo_spark.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    full_outer_join_all,
)
from meteo_spark.plans.history import deduplicate_delivered
from meteo_spark.schemas import LOADED_COLUMNS, MEASURES, OBSERVATION_COLUMNS
from meteo_spark.sources.csv_files import (
    PROVENANCE,
    data_lines,
    delivered_rows,
    file_headers,
    prepare_observations,
    values_by_header,
)
from meteo_spark.sources.datasets import read_csv_lines, read_observations
from meteo_spark.sources.warehouse import Warehouse
from meteo_spark.storage import kept_for_reuse, materialize

ACCEPTED_LINES = "accepted_lines"
QUARANTINED_LINES = "quarantined_lines"

_FITS_INT, _FITS_DOUBLE, _FITS_TIMESTAMP = 1, 2, 4


def _compatible_types_mask(value: Column) -> Column:
    """Return a bitmask of the types that a value from ``mask_non_numeric`` can be cast to.

    Failed casts are slow, so casts that cannot succeed are skipped.
    """
    return (
        when(
            value.contains(":"),
            when(parse_archive_time(value).isNotNull(), _FITS_TIMESTAMP).otherwise(0),
        )
        .when(
            ~value.contains(".") & value.try_cast("int").isNotNull(),
            _FITS_INT | _FITS_DOUBLE,
        )
        .when(value.try_cast("double").isNotNull(), _FITS_DOUBLE)
        .otherwise(0)
    )


def schema_report(lines: DataFrame) -> DataFrame:
    """Report the target name and narrowest compatible type of each column in each file."""
    join_keys = ["file_id", "position"]
    headers = file_headers(lines).select(
        "file_id", posexplode("headers").alias("position", "header")
    )
    cell_array = split(mask_non_numeric("line_text"), ",")
    cells = data_lines(lines).select(
        "file_id", posexplode(cell_array).alias("position", "cell")
    )
    values = cells.select(*join_keys, trim("cell").alias("value")).filter(
        F.col("value") != ""
    )
    classified = values.withColumn("fits", _compatible_types_mask(F.col("value")))
    column_stats = classified.groupBy(*join_keys).agg(
        count("*").alias("n_values"), bit_and("fits").alias("fits")
    )

    def is_compatible(type_flag: int) -> Column:
        return F.col("fits").bitwiseAND(type_flag) != 0

    header_to_name = create_map(
        *map(lit, chain.from_iterable((col.header, col.name) for col in LOADED_COLUMNS))
    )
    numeric_type = when(is_compatible(_FITS_INT), "int").when(
        is_compatible(_FITS_DOUBLE), "double"
    )
    inferred_type = numeric_type.when(is_compatible(_FITS_TIMESTAMP), "timestamp")
    return (
        full_outer_join_all([headers, column_stats], join_keys)
        .filter(F.col("header").isNotNull())
        .select(
            "file_id",
            (F.col("position") + 1).alias("column_no"),
            "header",
            header_to_name[F.col("header")].alias("column_name"),
            coalesce("n_values", lit(0)).alias("n_values"),
            inferred_type.otherwise("string").alias("inferred_type"),
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a typed row with its raw text and a quarantine ``reason`` (null if valid).

    In order of precedence, the reasons are ``cell_count`` (the cell count differs from the header's),
    ``bad_time``, and ``bad_number`` (a measure is present but cannot be parsed as its declared type).
    """
    parsed = prepare_observations(values_by_header(lines))
    n_cells = (
        octet_length("line_text") - octet_length(replace("line_text", lit(","))) + 1
    )
    reason = (
        when(~n_cells.eqNullSafe(F.col("n_headers")), "cell_count")
        .when(F.col("time").isNull(), "bad_time")
        .when(F.col("flawed").isNotNull(), "bad_number")
    )
    return parsed.select(
        *OBSERVATION_COLUMNS, *PROVENANCE, "line_text", reason.alias("reason")
    )


def quarantine_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Split a delivery into accepted rows and quarantined lines, overwriting both tables.

    The accepted rows can be passed directly to any of the history loads.
    """
    with kept_for_reuse(validate_lines(lines)) as validated:
        is_valid = F.col("reason").isNull()
        warehouse.replace(
            ACCEPTED_LINES, validated.filter(is_valid).drop("line_text", "reason")
        )
        quarantined = validated.filter(~is_valid).select(
            "file_id", "line_no", "city", "reason", "line_text"
        )
        warehouse.replace(QUARANTINED_LINES, quarantined)


def upsert_preview(observations: DataFrame, delivered: DataFrame) -> DataFrame:
    """Preview an upsert per file and city, using the latest delivered row for each city and time.

    Each row counts as ``n_new``, ``n_unchanged`` (equal to a stored row) or ``n_revised``. ``n_poorer`` counts
    rows with fewer non-null measures than a stored row, flagging files that would overwrite values with nulls.
    """
    join_keys = ["city", "time"]
    measures_sql = f"array({', '.join(MEASURES)})"
    measure_exprs = (
        f"{measures_sql} AS measures",
        f"size(array_compact({measures_sql})) AS n_measures",
    )
    source = materialize(
        deduplicate_delivered(delivered).selectExpr(
            *join_keys, "file_id", *measure_exprs
        )
    )
    matched = null_safe_join(
        observations,
        broadcast_if_small(source.select(*join_keys)),
        join_keys,
        "left_semi",
    )
    target = (
        matched.distinct()
        .selectExpr(*join_keys, *measure_exprs)
        .toDF(*join_keys, "stored", "n_stored")
    )
    match_counts = (
        null_safe_join(target, source, join_keys)
        .groupBy(*join_keys, "file_id")
        .agg(
            expr("bool_or(stored = measures) AS unchanged"),
            expr("bool_or(n_stored > n_measures) AS poorer"),
        )
        .groupBy("file_id", "city")
        .agg(
            count_if("unchanged").alias("n_unchanged"),
            count_if(~F.col("unchanged")).alias("n_revised"),
            count_if("poorer").alias("n_poorer"),
        )
    )
    counts = full_outer_join_all(
        [source.groupBy("file_id", "city").count(), match_counts], ["file_id", "city"]
    ).fillna(0)
    n_new = F.col("count") - F.col("n_unchanged") - F.col("n_revised")
    return counts.select(
        "file_id", "city", n_new.alias("n_new"), "n_unchanged", "n_revised", "n_poorer"
    )


def run_upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts and updates from upserting the delivered files into the history table."""
    return upsert_preview(
        read_observations(spark, data_dir),
        delivered_rows(read_csv_lines(spark, data_dir)),
    )


def run_csv_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types and report which headers map to loaded columns."""
    return schema_report(read_csv_lines(spark, data_dir))


def run_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered lines and return the quarantined ones with their rejection reason."""
    warehouse = Warehouse.scratch(spark)
    quarantine_lines(warehouse, read_csv_lines(spark, data_dir))
    return warehouse.read(QUARANTINED_LINES)
