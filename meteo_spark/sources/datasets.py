"""Readers for the input tables, each stored as a ``<name>.parquet`` file or directory in the data directory.

Schemas are explicit, so no schema inference job runs, regardless of how many files a table has.
"""

from pyspark.sql import DataFrame, SparkSession

from meteo_spark import schemas

TABLE_SCHEMAS = {
    "observations": schemas.OBSERVATIONS_SCHEMA,
    "cities": schemas.CITIES_SCHEMA,
    "csv_lines": schemas.CSV_LINES_SCHEMA,
    "api_polls": schemas.POLLS_SCHEMA,
    "topic_messages": schemas.MESSAGES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS`` without repartitioning it."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read previously loaded observations. There is normally one row per city and hour, but this isn't guaranteed."""
    return read_table(spark, data_dir, "observations")


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the city lookup table: code, live feed name, region, country and coordinates."""
    return read_table(spark, data_dir, "cities")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered city CSV files that have not been loaded yet, one row per line of text."""
    return read_table(spark, data_dir, "csv_lines")


def read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather API polls with their status codes and responses."""
    return read_table(spark, data_dir, "api_polls")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live topic's archived messages."""
    return read_table(spark, data_dir, "topic_messages")


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live topic's archived messages as a stream, with all of them in the first micro-batch."""
    # The streaming file source requires a directory or glob; the braces make even a single file path a glob.
    return spark.readStream.schema(schemas.MESSAGES_SCHEMA).parquet(
        f"{data_dir}/{{topic_messages.parquet}}"
    )
