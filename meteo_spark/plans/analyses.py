"""Registry of named analyses that run against the warehouse tables from the latest build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, year

from meteo_spark.climate import (
    covariation,
    extremes,
    grid,
    precipitation,
    temperature,
    wind,
)
from meteo_spark.models import (
    breaks,
    day_types,
    felt_temperature,
    forecasts,
    outliers,
    wind_distribution,
)
from meteo_spark.operators.joins import full_outer_join_all
from meteo_spark.operators.ranking import top_n
from meteo_spark.operators.totals import daily_totals, sums_and_counts
from meteo_spark.plans import dashboards
from meteo_spark.plans.build import build_warehouse
from meteo_spark.plans.history import HISTORY, create_scratch_history
from meteo_spark.plans.reports import STANDARD_REPORTS
from meteo_spark.quality import archive
from meteo_spark.schemas import OBSERVATION_COLUMNS
from meteo_spark.sources.csv_files import delivered_rows
from meteo_spark.sources.datasets import read_csv_lines
from meteo_spark.sources.warehouse import Warehouse

CITIES = "cities"


def warming_trend(observations: DataFrame) -> DataFrame:
    """Compute each city's temperature trend in degrees per decade from its monthly means."""
    return temperature.warming_trend(temperature.monthly_means(observations))


_HISTORY_ANALYSES = (
    archive.coverage_gaps,
    archive.deduplicate,
    archive.fill_temperature_gaps,
    archive.measure_quality_report,
    covariation.city_temperature_correlation,
    covariation.temperature_patterns,
    dashboards.label_observations,
    dashboards.observations_in_context,
    dashboards.period_summaries,
    day_types.weather_day_types,
    extremes.extreme_return_levels,
    felt_temperature.apparent_temperature_model,
    forecasts.forecast_next_day_temperature,
    forecasts.forecast_next_hour_rain,
    outliers.unusual_observations,
    precipitation.heaviest_precipitation,
    precipitation.longest_dry_spell,
    precipitation.winter_season_ranking,
    precipitation.yearly_rain_and_cloud,
    temperature.degree_days,
    temperature.frost_free_season,
    temperature.heat_waves,
    temperature.hourly_normals,
    temperature.monthly_anomalies,
    temperature.record_highs,
    temperature.temperature_percentiles,
    warming_trend,
    wind.daily_prevailing_wind,
    wind.wind_and_solar_resource,
    wind.wind_rose,
    wind_distribution.weibull_wind_fit,
)
_HISTORY_AND_CITIES_ANALYSES = (
    archive.neighbour_temperature_check,
    breaks.series_break_detection,
    dashboards.city_league_table,
    dashboards.regional_rollup,
    grid.daily_temperature_grid,
    precipitation.storm_systems,
)

# Maps each analysis name to its function and input tables.
ANALYSES = {
    **STANDARD_REPORTS,
    **{analysis.__name__: (analysis, HISTORY) for analysis in _HISTORY_ANALYSES},
    **{
        analysis.__name__: (analysis, HISTORY, CITIES)
        for analysis in _HISTORY_AND_CITIES_ANALYSES
    },
}


def analyse(
    warehouse: Warehouse,
    name: str,
    daily_df: DataFrame | None = None,
    **options: object
) -> DataFrame:
    """Run the named analysis from ``ANALYSES`` with the given options, without modifying any tables.

    To share one scan of the history, pass its :func:`daily_totals` as ``daily_df``. It must contain the
    aggregates that the analysis requires.
    """

    def read_input(table: str) -> DataFrame:
        if table == HISTORY and daily_df is not None:
            return daily_df
        df = warehouse.read(table)
        return df.select(*OBSERVATION_COLUMNS, "year") if table == HISTORY else df

    analysis, *tables = ANALYSES[name]
    return analysis(*map(read_input, tables), **options)


def yearly_digest(warehouse: Warehouse) -> DataFrame:
    """Join the results of five analyses for each city and year with data.

    The metrics are heat waves by start year, missing hours by gap end year, mean temperature (from 1980 on),
    snowfall in the winter months, and the number of days among the three windiest winter days across all cities.
    """

    def agg_by_year(df: DataFrame, time_col: str, agg_expr: str) -> DataFrame:
        return df.groupBy("city", year(time_col).alias("year")).agg(expr(agg_expr))

    totals = sums_and_counts("temperature_2m_c", "snowfall_cm")
    daily = daily_totals(
        warehouse.read(HISTORY),
        {**totals, **temperature.heat_totals(), **archive.coverage_totals()},
    )
    windiest = analyse(warehouse, "windiest_winter_days", scope="global")
    snowfall = analyse(warehouse, "snowfall_by_year", daily, winter_only=True)
    yearly_dfs = [
        daily.select("city", year("time").alias("year")).dropna().distinct(),
        agg_by_year(
            analyse(warehouse, "heat_waves", daily),
            "start_date",
            "count(*) AS n_heat_waves",
        ),
        agg_by_year(
            analyse(warehouse, "coverage_gaps", daily),
            "gap_end",
            "sum(missing_hours) AS missing_hours",
        ),
        analyse(warehouse, "yearly_avg_temperature", daily, since=1980),
        snowfall.selectExpr("city", "year", "total_snowfall AS winter_snowfall"),
        agg_by_year(
            top_n(windiest, ["rank_windiest_days", "city", "day"], 3),
            "day",
            "count(*) AS n_windiest_days",
        ),
    ]
    return full_outer_join_all(yearly_dfs, ["city", "year"]).fillna(
        0, ["n_heat_waves", "missing_hours", "n_windiest_days"]
    )


def run_analyse_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into the history and return five analyses of the stored tables per city and year."""
    warehouse = create_scratch_history(spark, data_dir)
    build_warehouse(warehouse, delivered_rows(read_csv_lines(spark, data_dir)))
    return yearly_digest(warehouse)
