"""Weather types learned by clustering all city-days."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    stddev_pop,
    struct,
    xxhash64,
)

from meteo_spark.operators.periods import aggregate_by_date
from meteo_spark.operators.rows import filter_not_null
from meteo_spark.sources.datasets import read_observations
from meteo_spark.storage import materialize

_DAILY_MEANS = {
    "avg_temperature": "temperature_2m_c",
    "avg_humidity": "relative_humidity_2m_percent",
    "avg_cloud_cover": "cloud_cover_percent",
    "avg_wind_speed": "wind_speed_10m_kmh",
}

# A standard deviation below this is rounding noise in the daily means, so the feature is treated as constant.
_CONSTANT_BELOW = 1e-9


def weather_day_types(
    observations: DataFrame, n_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Assign a k-means ``day_type`` to every city-day that has all four daily means.

    Features are standardised so they have equal weight. Clusters are numbered from coldest to warmest.
    """
    means = (avg(measure).alias(name) for name, measure in _DAILY_MEANS.items())
    daily = materialize(
        filter_not_null(aggregate_by_date(observations, *means), *_DAILY_MEANS)
    )
    approx_distinct = hll_sketch_estimate(
        hll_sketch_agg(xxhash64(*(F.round(name, 6) for name in _DAILY_MEANS)))
    )
    moments = (struct(avg(name), stddev_pop(name)) for name in _DAILY_MEANS)
    n_distinct, *feature_stats = daily.agg(approx_distinct, *moments).first()
    if n_distinct < 2:
        return daily.withColumn("day_type", lit(0))

    standardised = (
        (col(name) - mean) / stddev if stddev > _CONSTANT_BELOW else lit(0.0)
        for name, (mean, stddev) in zip(_DAILY_MEANS, feature_stats, strict=True)
    )
    features_df = daily.withColumn("features", array_to_vector(array(*standardised)))
    model = KMeans(k=min(n_clusters, n_distinct), seed=seed, maxIter=100, tol=0.02).fit(
        features_df
    )

    cluster_temperatures = [
        (centre[0], cluster) for cluster, centre in enumerate(model.clusterCenters())
    ]
    cluster_ranks = lit(
        [
            sorted(cluster_temperatures).index(cluster)
            for cluster in cluster_temperatures
        ]
    )
    return model.transform(features_df).select(
        *daily.columns, cluster_ranks[col("prediction")].alias("day_type")
    )


def run_weather_day_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all city-days into six weather types."""
    return weather_day_types(read_observations(spark, data_dir))
