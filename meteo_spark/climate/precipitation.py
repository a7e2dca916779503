"""Precipitation statistics: totals, dry spells, heavy rainfall, storm systems and winter rankings.

Each reading covers the preceding hour, so readings are averaged per clock hour before summing to avoid double counting.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    max_by,
    struct,
    try_divide,
    unix_date,
    year,
)

from meteo_spark.functions.calendar import (
    HOURS_PER_DAY,
    hour_number_to_timestamp,
    winter_year,
)
from meteo_spark.functions.units import count_above
from meteo_spark.operators.components import connected_components
from meteo_spark.operators.joins import null_safe_join
from meteo_spark.operators.periods import (
    aggregate_by_date,
    aggregate_by_hour,
    hourly_means,
    aggregate_hours_by_date,
)
from meteo_spark.operators.proximity import NEIGHBOUR_RADIUS_KM, neighbours
from meteo_spark.operators.ranking import SUM_DECIMALS, with_rank
from meteo_spark.operators.rows import filter_months
from meteo_spark.operators.series import as_spans, merge_spans, with_rolling_aggregates
from meteo_spark.plans.summaries import CLOUDY_THRESHOLD_PERCENT
from meteo_spark.sources.datasets import read_cities, read_observations
from meteo_spark.storage import materialize

PRECIPITATION = "precipitation_mm"


def daily_precipitation(observations: DataFrame) -> DataFrame:
    """Compute ``day_total_mm`` for each city and date with at least one non-null reading."""
    total = F.round(F.sum(PRECIPITATION), SUM_DECIMALS).alias("day_total_mm")
    return aggregate_hours_by_date(hourly_means(observations, PRECIPITATION), total)


def yearly_rain_and_cloud(observations: DataFrame) -> DataFrame:
    """Compute actual precipitation totals and cloudy calendar days per city-year, unlike the ``cloudy_season`` table."""
    hourly = aggregate_by_hour(
        observations,
        avg(PRECIPITATION).alias("amount"),
        avg("cloud_cover_percent").alias("cover"),
    )
    daily = aggregate_hours_by_date(
        hourly,
        F.sum("amount").alias("amount"),
        F.round(avg("cover"), SUM_DECIMALS).alias("cover"),
    )
    return daily.groupBy("city", year("obs_date").alias("year")).agg(
        count("*").alias("n_days"),
        count_above("cover", CLOUDY_THRESHOLD_PERCENT).alias("cloudy_days"),
        F.sum("amount").alias("total_precipitation_mm"),
    )


def longest_dry_spell(observations: DataFrame, dry_below_mm: float = 1.0) -> DataFrame:
    """Find the longest dry spell per city and year, taking the earliest on ties. A day with no data ends a spell."""
    daily = daily_precipitation(observations).withColumn("year", year("obs_date"))
    dry_days = as_spans(
        daily.filter(col("day_total_mm") < dry_below_mm), unix_date("obs_date")
    )
    spells = merge_spans(dry_days, ["city", "year"], 1, count("*").alias("n_days"))
    spell = struct(
        date_from_unix_date("first").alias("start_date"),
        date_from_unix_date("last").alias("end_date"),
        "n_days",
    )
    longest = max_by(spell, struct("n_days", -col("first")))
    return (
        spells.groupBy("city", "year")
        .agg(longest.alias("spell"))
        .select("city", "year", "spell.*")
    )


def heaviest_precipitation(
    observations: DataFrame, hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Find the wettest rolling window of ``hours`` clock hours per city and year, taking the earliest on ties.

    A window is labelled by its last hour and may start in the previous year. Missing hours add nothing to its total.
    """
    rolling_totals = with_rolling_aggregates(
        hourly_means(observations, PRECIPITATION),
        {"total_mm": F.sum(PRECIPITATION), "n_hours": count("*")},
        ["city"],
        "hour",
        reach=hours - 1,
    ).withColumn("last_hour", hour_number_to_timestamp("hour"))
    wettest_then_earliest = struct(F.round("total_mm", SUM_DECIMALS), -col("hour"))
    heaviest = max_by(struct("last_hour", "total_mm", "n_hours"), wettest_then_earliest)
    yearly = rolling_totals.groupBy("city", year("last_hour").alias("year")).agg(
        heaviest.alias("span")
    )
    return yearly.select("city", "year", "span.*")


def _storm_key(date: Column, city_col: str) -> Column:
    return struct(date.alias("storm_date"), col(city_col).alias("storm_city"))


def storm_systems(
    observations: DataFrame,
    cities: DataFrame,
    heavy_mm: float = 10.0,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Assign each city-day with heavy precipitation to a storm system.

    Two such days share an edge if they are at most one day apart and in the same or neighbouring cities.
    Each connected component is a storm, identified by its smallest (date, city) node.
    """
    heavy_days = materialize(
        daily_precipitation(observations).filter(col("day_total_mm") >= heavy_mm)
    )
    obs_date = col("obs_date")
    nodes = heavy_days.withColumn("node", _storm_key(obs_date, "city"))

    same_city_edges = nodes.select(
        col("node").alias("a"), _storm_key(obs_date + 1, "city").alias("b")
    )
    neighbour_edges = nodes.join(neighbours(cities, radius_km), "city").select(
        col("node").alias("a"),
        explode(
            array(
                _storm_key(obs_date, "neighbour"), _storm_key(obs_date + 1, "neighbour")
            )
        ).alias("b"),
    )
    candidate_edges = same_city_edges.union(neighbour_edges.filter(col("a") < col("b")))
    edges = candidate_edges.join(nodes.select(col("node").alias("b")), "b", "left_semi")

    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled = labelled.withColumn("storm", coalesce("component", "node"))
    storm_sizes = labelled.groupBy("storm").agg(count("*").alias("storm_size"))
    storms = null_safe_join(labelled, storm_sizes, ["storm"])
    return storms.select("city", "obs_date", "day_total_mm", "storm.*", "storm_size")


def winter_season_ranking(observations: DataFrame) -> DataFrame:
    """Rank the cities by snowfall in each winter, from December through the following February."""
    daily = aggregate_by_date(
        filter_months(observations),
        F.sum("snowfall_cm").alias("snowfall"),
        F.max("snow_depth_m").alias("snow_depth"),
        F.sum("temperature_2m_c").alias("temperature_sum"),
        count("temperature_2m_c").alias("n_temperatures"),
    )
    winters = daily.groupBy("city", winter_year("obs_date").alias("winter_year")).agg(
        count("*").alias("n_days"),
        F.sum("snowfall").alias("total_snowfall"),
        F.max("snow_depth").alias("max_snow_depth"),
        try_divide(F.sum("temperature_sum"), F.sum("n_temperatures")).alias(
            "avg_temperature"
        ),
    )
    return with_rank(
        winters, "snowfall_rank", "total_snowfall", ["winter_year"], SUM_DECIMALS
    )


def run_yearly_rain_and_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's yearly precipitation total and number of cloudy calendar days."""
    return yearly_rain_and_cloud(read_observations(spark, data_dir))


def run_longest_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's longest run of dry days in every year."""
    return longest_dry_spell(read_observations(spark, data_dir))


def run_heaviest_24h_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the wettest 24-hour window per city and year, for flood planning."""
    return heaviest_precipitation(read_observations(spark, data_dir))


def run_storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster heavy precipitation into storm systems across neighbouring cities and consecutive days."""
    return storm_systems(
        read_observations(spark, data_dir), read_cities(spark, data_dir)
    )


def run_winter_season_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cities by snowfall in each winter, from December through February."""
    return winter_season_ranking(read_observations(spark, data_dir))
