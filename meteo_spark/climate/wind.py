"""Wind climatology: direction statistics and wind and solar energy resources."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, month, struct

from meteo_spark.functions.calendar import HOURS_PER_DAY, calendar_date, day_key
from meteo_spark.functions.compass import compass_sector, sector_label
from meteo_spark.functions.units import kmh_to_metres_per_second
from meteo_spark.operators.rows import filter_not_null
from meteo_spark.sources.datasets import read_observations

AIR_DENSITY_KG_M3 = 1.225


def daily_prevailing_wind(observations: DataFrame) -> DataFrame:
    """Return the most frequent wind direction per city and day, with its share and mean speed.

    Unknown directions are excluded. Ties go to the first compass point clockwise from north.
    """
    valid_df = filter_not_null(
        observations.withColumn("sector", compass_sector("wind_direction_10m")),
        "time",
        "sector",
    )
    sector_df = valid_df.groupBy(
        "city", calendar_date("time").alias("day"), "sector"
    ).agg(count("*").alias("n_rows"), avg("wind_speed_10m_kmh").alias("speed"))
    ranking_key = struct("n_rows", -col("sector"), "sector", "speed")
    daily_df = sector_df.groupBy("city", "day").agg(
        F.max(ranking_key).alias("top"), F.sum("n_rows").alias("n_rows")
    )
    return daily_df.select(
        "city",
        day_key("day").alias("day"),
        sector_label("top.sector").alias("cardinal_direction"),
        (col("top.n_rows") / col("n_rows")).alias("direction_share"),
        col("top.speed").alias("avg_wind_speed_10m_kmh"),
    )


def wind_rose(observations: DataFrame, bin_width_kmh: int = 10) -> DataFrame:
    """Return each city's wind frequency distribution by compass point and speed bin."""
    speed = col("wind_speed_10m_kmh")
    speed_bin = (floor(speed / bin_width_kmh) * bin_width_kmh).cast("int")
    counts_df = (
        observations.filter(speed >= 0)
        .groupBy(
            "city",
            compass_sector("wind_direction_10m").alias("sector"),
            speed_bin.alias("speed_from_kmh"),
        )
        .agg(count("*").alias("n_rows"))
    )
    share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy("city"))
    direction = sector_label("sector").alias("cardinal_direction")
    return counts_df.select(
        "city", direction, "speed_from_kmh", "n_rows", share.alias("share")
    )


def wind_and_solar_resource(
    observations: DataFrame, calm_kmh: float = 10.0, low_solar_w_m2: float = 50.0
) -> DataFrame:
    """Return wind power density at 100 m, solar energy and how often both are low, per city and calendar month."""
    speed = col("wind_speed_100m_kmh")
    radiation = col("shortwave_radiation")
    speed_m_s = kmh_to_metres_per_second(speed)
    return (
        filter_not_null(observations, "time")
        .filter((speed >= 0) & (radiation >= 0))
        .groupBy("city", month("time").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            (0.5 * AIR_DENSITY_KG_M3 * avg(speed_m_s * speed_m_s * speed_m_s)).alias(
                "wind_power_w_m2"
            ),
            (avg(radiation) * HOURS_PER_DAY / 1000).alias("solar_kwh_m2_day"),
            avg(((speed < calm_kmh) & (radiation < low_solar_w_m2)).cast("int")).alias(
                "lull_share"
            ),
        )
    )


def run_daily_prevailing_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's prevailing compass direction per day."""
    return daily_prevailing_wind(read_observations(spark, data_dir))


def run_wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each city's wind rose: wind frequency by direction and speed."""
    return wind_rose(read_observations(spark, data_dir))


def run_wind_and_solar_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's wind and solar resources by calendar month, and how often both are low at once."""
    return wind_and_solar_resource(read_observations(spark, data_dir))
