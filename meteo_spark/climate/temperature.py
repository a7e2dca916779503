"""Temperature statistics: normals, anomalies, trends, records and seasons.

All statistics use the observations with a non-null time and temperature. Duplicates are not removed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    dayofmonth,
    hour,
    month,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from meteo_spark.operators.periods import aggregate_by_date, aggregate_by_month
from meteo_spark.operators.ranking import MEAN_DECIMALS, SUM_DECIMALS
from meteo_spark.operators.rows import filter_not_null
from meteo_spark.operators.series import as_spans, merge_spans
from meteo_spark.operators.totals import Totals, total_or_value
from meteo_spark.sources.datasets import read_observations

TEMPERATURE = "temperature_2m_c"


def temperatures(observations: DataFrame) -> DataFrame:
    """Filter to observations with a non-null time and temperature."""
    return filter_not_null(observations, "time", TEMPERATURE)


def monthly_means(observations: DataFrame) -> DataFrame:
    """Compute ``avg_temperature`` per city, year and month."""
    return aggregate_by_month(
        temperatures(observations), avg(TEMPERATURE).alias("avg_temperature")
    )


def daily_anomalies(observations: DataFrame) -> DataFrame:
    """Compute ``avg_temperature`` per city-day and its ``anomaly`` from the city's normal for that calendar month."""
    mean = avg(TEMPERATURE).alias("avg_temperature")
    count = F.count("*").alias("n_rows")
    daily = aggregate_by_date(temperatures(observations), mean, count)
    monthly_normal = avg("avg_temperature").over(
        Window.partitionBy("city", month("obs_date"))
    )
    return daily.withColumn(
        "anomaly", F.round(col("avg_temperature") - monthly_normal, MEAN_DECIMALS)
    )


def hourly_normals(observations: DataFrame) -> DataFrame:
    """Compute each city's diurnal cycle: mean and standard deviation per calendar month and hour of day."""
    return (
        temperatures(observations)
        .groupBy("city", month("time").alias("month"), hour("time").alias("hour"))
        .agg(
            F.count("*").alias("n_rows"),
            count_distinct(year("time")).alias("n_years"),
            avg(TEMPERATURE).alias("normal_temperature"),
            F.round(stddev_samp(TEMPERATURE), MEAN_DECIMALS).alias(
                "stddev_temperature"
            ),
        )
    )


def monthly_anomalies(observations: DataFrame) -> DataFrame:
    """Compute each city-month's anomaly from the normal for that calendar month, weighting all years equally."""
    city_month_window = Window.partitionBy("city", "month")
    monthly = monthly_means(observations).withColumns(
        {
            "normal_temperature": avg("avg_temperature").over(city_month_window),
            "n_years": F.count("*").over(city_month_window),
        }
    )
    return monthly.withColumn(
        "anomaly",
        F.round(col("avg_temperature") - col("normal_temperature"), MEAN_DECIMALS),
    )


def warming_trend(monthly: DataFrame) -> DataFrame:
    """Fit each city's linear trend in degrees per decade from the output of :func:`monthly_means`.

    The regression has an intercept per calendar month and a shared slope, so years with missing seasons
    don't bias it. The trend is null if no calendar month appears in at least two years.
    """
    calendar_month_stats = monthly.groupBy("city", "month").agg(
        F.count("*").alias("n_months"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        regr_sxy("avg_temperature", "year").alias("covariation"),
        regr_sxx("avg_temperature", "year").alias("variation"),
    )
    slope = try_divide(F.sum("covariation"), F.sum("variation"))
    return calendar_month_stats.groupBy("city").agg(
        F.sum("n_months").alias("n_months"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.round(10 * slope, MEAN_DECIMALS).alias("trend_c_per_decade"),
    )


def heat_totals() -> Totals:
    """Define the daily pre-aggregates that :func:`heat_waves` accepts in place of raw observations."""
    return {"highest": F.max(TEMPERATURE)}


def heat_waves(
    observations: DataFrame, threshold_c: float = 30.0, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days on which a city reached ``threshold_c``."""
    temperature = total_or_value(observations, "highest", TEMPERATURE)
    hot_days = aggregate_by_date(
        observations.filter(temperature >= threshold_c), **heat_totals()
    )
    runs = merge_spans(
        as_spans(hot_days, unix_date("obs_date")),
        ["city"],
        1,
        F.count("*").alias("n_days"),
        F.max("highest").alias("peak_temperature"),
    )
    return runs.filter(col("n_days") >= min_days).select(
        "city",
        date_from_unix_date("first").alias("start_date"),
        date_from_unix_date("last").alias("end_date"),
        "n_days",
        "peak_temperature",
    )


def record_highs(observations: DataFrame) -> DataFrame:
    """Find the dates on which a city was hotter than on the same calendar day of every earlier year."""
    daily = aggregate_by_date(
        temperatures(observations), F.max(TEMPERATURE).alias("max_temperature")
    )
    prior_years_window = (
        Window.partitionBy("city", month("obs_date"), dayofmonth("obs_date"))
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    highest_then_earliest = struct(
        "max_temperature", (-year("obs_date")).alias("negated_year")
    )
    return (
        daily.withColumn(
            "record", F.max(highest_then_earliest).over(prior_years_window)
        )
        .filter(col("max_temperature") > col("record.max_temperature"))
        .select(
            "city",
            col("obs_date").alias("record_date"),
            "max_temperature",
            col("record.max_temperature").alias("previous_record"),
            (-col("record.negated_year")).alias("previous_year"),
        )
    )


def degree_days(observations: DataFrame, base_c: float = 18.0) -> DataFrame:
    """Compute heating and cooling degree days per city and date, with year-to-date totals.

    Degree days measure how far the midpoint of the daily minimum and maximum is below or above ``base_c``.
    """
    daily = aggregate_by_date(
        temperatures(observations),
        ((F.min(TEMPERATURE) + F.max(TEMPERATURE)) / 2).alias("mid_temperature"),
    )
    delta = F.round(col("mid_temperature") - base_c, SUM_DECIMALS)
    degree_day_cols = {
        "heating_degrees": when(delta < 0, -delta).otherwise(0.0),
        "cooling_degrees": when(delta > 0, delta).otherwise(0.0),
    }
    ytd_window = Window.partitionBy("city", year("obs_date")).orderBy("obs_date")
    return daily.withColumns(degree_day_cols).withColumns(
        {
            f"{kind}_to_date": F.sum(f"{kind}_degrees").over(ytd_window)
            for kind in ("heating", "cooling")
        }
    )


def frost_free_season(observations: DataFrame) -> DataFrame:
    """Find each city-year's last frost before July, first frost from July onward, and the number of days between."""
    daily = aggregate_by_date(
        temperatures(observations), (F.min(TEMPERATURE) < 0).alias("frost")
    )
    has_frost = col("frost")
    before_july = month("obs_date") < 7
    yearly = daily.groupBy("city", year("obs_date").alias("year")).agg(
        count_if(has_frost).alias("frost_days"),
        F.max(when(has_frost & before_july, col("obs_date"))).alias(
            "last_spring_frost"
        ),
        F.min(when(has_frost & ~before_july, col("obs_date"))).alias(
            "first_autumn_frost"
        ),
    )
    return yearly.withColumn(
        "frost_free_days", datediff("first_autumn_frost", "last_spring_frost") - 1
    )


def temperature_percentiles(observations: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate 5th, 50th and 95th temperature percentiles per city and calendar month.

    Uses bounded-size sketches merged across tasks; the relative rank error is at most ``1 / accuracy``.
    """
    monthly = (
        temperatures(observations)
        .groupBy("city", month("time").alias("month"))
        .agg(
            F.count("*").alias("n_values"),
            percentile_approx(TEMPERATURE, [0.05, 0.5, 0.95], accuracy).alias("p"),
        )
    )
    percentile_cols = (
        col("p")[index].alias(name) for index, name in enumerate(("p05", "p50", "p95"))
    )
    return monthly.select("city", "month", "n_values", *percentile_cols)


def run_hourly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each city's typical daily temperature cycle for every calendar month."""
    return hourly_normals(read_observations(spark, data_dir))


def run_monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's monthly temperature anomalies."""
    return monthly_anomalies(read_observations(spark, data_dir))


def run_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's seasonally adjusted temperature trend in degrees per decade."""
    return warming_trend(monthly_means(read_observations(spark, data_dir)))


def run_heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each city's runs of three or more days that reach 30 degrees."""
    return heat_waves(read_observations(spark, data_dir))


def run_record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a city broke its temperature record for that calendar day."""
    return record_highs(read_observations(spark, data_dir))


def run_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days per city and date, with year-to-date totals."""
    return degree_days(read_observations(spark, data_dir))


def run_frost_free_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's last spring frost, first autumn frost and growing season per year."""
    return frost_free_season(read_observations(spark, data_dir))


def run_approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per city and calendar month."""
    return temperature_percentiles(read_observations(spark, data_dir))
