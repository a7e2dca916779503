"""Ad hoc SQL queries against ``data``, ``winter``, ``wind`` and ``cloudy_season``."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from meteo_spark.plans.history import HISTORY
from meteo_spark.plans.summaries import REPORT_TABLES, SUMMARIES
from meteo_spark.sources.datasets import read_observations
from meteo_spark.sources.warehouse import Warehouse

# Frequently used queries. Together they cover all four tables and include a join.
SAVED_STATEMENTS = {
    "freezing_winters": """
        SELECT city, count(*) AS winters, count_if(round(avg_temperature, 9) < 0) AS freezing
        FROM winter WHERE winter = 1 GROUP BY city""",
    "gusty_days_by_month": """
        SELECT city, extract(MONTH FROM day) AS month, count(*) AS days
        FROM wind WHERE round(avg_wind_gusts_10m_kmh, 9) >= 30 GROUP BY ALL""",
    "cloudy_days_of_snowy_years": """
        SELECT city, year, cloudy_days
        FROM cloudy_season JOIN winter USING (city, year) WHERE winter = 1 AND avg_snow_depth > 0""",
    "rain_on_snow": """
        SELECT city, year(time) AS year, count(*) AS observations
        FROM data WHERE rain_mm > 0 AND snow_depth_m > 0 GROUP BY ALL""",
}


def register_table_views(warehouse: Warehouse) -> None:
    """Let this session's SQL find every table of the warehouse, as it is now, by its bare name."""
    for name in warehouse.tables():
        warehouse.refresh(name)
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS TABLE {warehouse.qualified(name)}"
        )


def register_observation_views(observations: DataFrame) -> None:
    """Register the four tables as lazily computed views over the observations, for use without a warehouse."""
    observations.createOrReplaceTempView(HISTORY)
    for name in REPORT_TABLES:
        SUMMARIES[name].derive(observations).createOrReplaceTempView(name)


def execute_statements(spark: SparkSession, statements: Mapping[str, str]) -> DataFrame:
    """Union named queries to run as one job. Their schemas differ, so each ``result_row`` is serialized as JSON."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("result_row")
    results = (
        spark.sql(query).select(lit(name).alias("report"), row_json)
        for name, query in statements.items()
    )
    return reduce(DataFrame.union, results)


def run_adhoc_sql_reports(
    spark: SparkSession, data_dir: str, statements: Mapping[str, str] = SAVED_STATEMENTS
) -> DataFrame:
    """Run SQL statements (the saved queries by default) against the history and its three summaries."""
    register_observation_views(read_observations(spark, data_dir))
    return execute_statements(spark, statements)
