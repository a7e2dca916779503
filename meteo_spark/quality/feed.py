"""Batch audits of the live feed: late data, outages, coverage and consistency with historical observations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    coalesce,
    col,
    collate,
    count,
    count_if,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)

from meteo_spark.functions.calendar import (
    calendar_date,
    minute_number,
    minute_number_to_timestamp,
)
from meteo_spark.operators.joins import broadcast_if_small
from meteo_spark.operators.proximity import with_nearest_city
from meteo_spark.operators.ranking import MEAN_DECIMALS
from meteo_spark.operators.rows import filter_not_null
from meteo_spark.operators.series import (
    block_id,
    with_preceding_max,
    with_balanced_blocks,
    with_rolling_aggregates,
)
from meteo_spark.sources.datasets import (
    read_cities,
    read_messages,
    read_observations,
    read_polls,
)
from meteo_spark.sources.messages import (
    ARRIVAL_ORDER,
    city_codes,
    located_readings,
    poll_succeeded,
    readings,
    timed_readings,
)
from meteo_spark.sources.warehouse import Warehouse
from meteo_spark.storage import materialize

FEED_SUMMARIES = "feed_summaries"

# HyperLogLog sketches with 2 ** 15 buckets take at most 32 kB and have a standard error of about 0.6%.
_SKETCH_BITS = 15


def late_reading_audit(
    messages: DataFrame, lateness_minutes: int = 10, window_minutes: int = 60
) -> DataFrame:
    """Measure event-time lag per location, to help tune the watermark delay.

    Lag is relative to the maximum event time of all readings that arrived in an earlier minute. A reading
    is late if its lag exceeds ``lateness_minutes``, and lost if all of its windows had already closed.
    """
    arrival = minute_number("arrived_at").alias("arrival")
    event = minute_number("event_time").alias("event")
    arrivals = materialize(
        timed_readings(messages).select("location_name", arrival, event)
    )
    max_per_minute = arrivals.groupBy("arrival").agg(F.max("event").alias("newest"))
    running_max = with_preceding_max(
        max_per_minute, "front", "newest", [], ["arrival"], block_id("arrival")
    )
    lag = greatest(col("front") - col("event"), lit(0))
    return (
        arrivals.join(
            broadcast_if_small(running_max.select("arrival", "front")), "arrival"
        )
        .groupBy("location_name")
        .agg(
            count("*").alias("n_readings"),
            count_if(lag > lateness_minutes).alias("n_late"),
            count_if(lag >= lateness_minutes + window_minutes).alias("n_lost"),
            F.max(lag).alias("max_lag_minutes"),
        )
    )


def poll_outages(polls: DataFrame) -> DataFrame:
    """Return each location's outages (runs of consecutive failed polls) with their recovery times.

    Polls are grouped by the preceding successful poll, so a group holds one run of failures and the
    success that ends it.
    """
    partition_by = ["asked_name"]
    order_by = ["polled_at", "poll_id"]
    poll_key = struct(*order_by)
    succeeded = col("succeeded")
    outcomes = with_balanced_blocks(
        polls.select(*partition_by, *order_by, poll_succeeded().alias("succeeded")),
        partition_by,
        order_by,
    )
    with_last_success = with_preceding_max(
        outcomes,
        "last_success",
        when(succeeded, poll_key),
        partition_by,
        order_by,
        col("block"),
    )
    runs = with_last_success.groupBy("asked_name", "last_success").agg(
        F.min(poll_key).alias("first"),
        count_if(~succeeded).alias("n_failed"),
        F.max(when(succeeded, col("polled_at"))).alias("recovered_at"),
    )
    return runs.filter(col("n_failed") > 0).select(
        "asked_name",
        col("first.poll_id").alias("first_poll_id"),
        col("first.polled_at").alias("started_at"),
        "n_failed",
        "recovered_at",
    )


def store_feed_summaries(warehouse: Warehouse, messages: DataFrame) -> None:
    """Upsert the message count and HyperLogLog sketches of locations and readings for each event date.

    A date's messages may span several deliveries. Each delivery gets its own summary, keyed by a hash
    of its messages' shard IDs and offsets, so the write is idempotent.
    """
    daily_summaries = (
        located_readings(messages)
        .groupBy(calendar_date("event_time").alias("event_date"))
        .agg(
            bit_xor(xxhash64("shard_id", "message_offset")).alias("delivery"),
            count("*").alias("n_messages"),
            hll_sketch_agg(xxhash64("location_name"), _SKETCH_BITS).alias("locations"),
            hll_sketch_agg(xxhash64("location_name", "event_time"), _SKETCH_BITS).alias(
                "readings"
            ),
        )
    )
    warehouse.create(FEED_SUMMARIES, daily_summaries.schema, ["event_date"])
    warehouse.upsert(FEED_SUMMARIES, daily_summaries, ["event_date", "delivery"])


def feed_coverage(summaries: DataFrame) -> DataFrame:
    """Estimate distinct location and reading counts per day, plus a grand total row with a null date."""
    aggregates = (
        coalesce(F.sum("n_messages"), lit(0)).alias("n_messages"),
        hll_union_agg("locations").alias("locations"),
        hll_union_agg("readings").alias("readings"),
    )
    daily_totals = summaries.groupBy("event_date").agg(*aggregates)
    return daily_totals.unionByName(
        summaries.agg(*aggregates), allowMissingColumns=True
    ).select(
        "event_date",
        "n_messages",
        hll_sketch_estimate("locations").alias("approx_locations"),
        hll_sketch_estimate("readings").alias("approx_readings"),
    )


def nearest_archive_city(
    messages: DataFrame, cities: DataFrame, observations: DataFrame
) -> DataFrame:
    """Match each live location's latest coordinates to the nearest city with historical observations."""
    location_cols = ["location_name", "lat", "lon"]
    latest_position = F.max(struct(*ARRIVAL_ORDER, "lat", "lon")).alias("last")
    locations = (
        filter_not_null(readings(messages, location_cols), *location_cols)
        .groupBy("location_name")
        .agg(latest_position)
    )
    archive_cities = cities.join(observations.select("city").distinct(), "city").select(
        "city", "lat", "lon"
    )
    return with_nearest_city(
        locations.select("location_name", "last.lat", "last.lon"),
        materialize(archive_cities),
    )


def location_name_variants(messages: DataFrame, cities: DataFrame) -> DataFrame:
    """Find live location names that differ from a city's name only by case, surrounding spaces or Unicode form.

    Names are matched exactly everywhere else, so these readings are never joined to their city.
    """

    def normalize_name(col_name: str) -> Column:
        return collate(trim(col_name), "UNICODE_CI")

    name_counts = (
        readings(messages, ["location_name"])
        .groupBy("location_name")
        .agg(count("*").alias("n_messages"))
    )
    registered_names = cities.select(
        "city", col("location_name").alias("registered_name")
    )
    return (
        name_counts.join(cities, "location_name", "left_anti")
        .join(
            registered_names,
            normalize_name("location_name") == normalize_name("registered_name"),
        )
        .select("location_name", "city", "registered_name", "n_messages")
    )


def _lookup_archive_as_of(
    lookup_keys: DataFrame, observations: DataFrame, tolerance_minutes: int
) -> DataFrame:
    """Return the latest ``archive_c`` within the tolerance for each ``city`` and ``minute`` number with a match.

    This as-of lookup unions both sides and applies a trailing window instead of a join. Only observations
    in the time range needed by ``lookup_keys`` are read.
    """
    start, end = (
        lit(minute).cast("bigint")
        for minute in lookup_keys.agg(F.min("minute"), F.max("minute")).first()
    )
    in_range = col("time").between(
        minute_number_to_timestamp(start - tolerance_minutes),
        minute_number_to_timestamp(end),
    )
    ceil_minute = minute_number(col("time") - expr("INTERVAL 1 MICROSECOND")) + 1
    archive = (
        filter_not_null(observations, "temperature_2m_c")
        .filter(in_range)
        .groupBy("city", "time")
        .agg(avg("temperature_2m_c").alias("archive_c"))
        .groupBy("city", ceil_minute.alias("minute"))
        .agg(F.max(struct("time", "archive_c")).alias("archived"))
    )
    timeline = lookup_keys.distinct().unionByName(archive, allowMissingColumns=True)
    within_tolerance = col("latest.time") >= minute_number_to_timestamp(
        col("minute") - tolerance_minutes
    )
    return (
        with_rolling_aggregates(
            timeline,
            {"latest": F.max("archived")},
            ["city"],
            "minute",
            tolerance_minutes,
        )
        .filter(col("archived").isNull() & within_tolerance)
        .select("city", "minute", "latest.archive_c")
    )


def live_vs_archive(
    messages: DataFrame,
    cities: DataFrame,
    observations: DataFrame,
    tolerance_minutes: int = 60,
) -> DataFrame:
    """Compute each city's bias and mean absolute difference between live and archived temperatures.

    Each live reading is compared with the latest archived value at most ``tolerance_minutes`` earlier.
    """
    live = materialize(
        filter_not_null(located_readings(messages, "temp_c"), "temp_c")
        .join(broadcast_if_small(city_codes(cities)), "location_name")
        .select("city", minute_number("event_time").alias("minute"), "temp_c")
    )
    matches = _lookup_archive_as_of(
        live.select("city", "minute"), observations, tolerance_minutes
    )
    difference = col("temp_c") - col("archive_c")
    return (
        live.join(broadcast_if_small(matches), ["city", "minute"], "left")
        .groupBy("city")
        .agg(
            count("*").alias("n_readings"),
            count(difference).alias("n_matched"),
            F.round(avg(difference), MEAN_DECIMALS).alias("bias_c"),
            F.round(avg(F.abs(difference)), MEAN_DECIMALS).alias("mean_abs_diff_c"),
        )
    )


def run_late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the event-time lag of readings per location."""
    return late_reading_audit(read_messages(spark, data_dir))


def run_poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the polling outages during which a location had no published readings."""
    return poll_outages(read_polls(spark, data_dir))


def run_approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store compact daily feed summaries and use them to estimate coverage."""
    warehouse = Warehouse.scratch(spark)
    store_feed_summaries(warehouse, read_messages(spark, data_dir))
    return feed_coverage(warehouse.read(FEED_SUMMARIES))


def run_nearest_archive_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every live location to the nearest city with historical observations."""
    return nearest_archive_city(
        read_messages(spark, data_dir),
        read_cities(spark, data_dir),
        read_observations(spark, data_dir),
    )


def run_location_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the location name variants whose readings fail to join to their city."""
    return location_name_variants(
        read_messages(spark, data_dir), read_cities(spark, data_dir)
    )


def run_live_vs_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live feed with overlapping historical observations and report each city's bias."""
    return live_vs_archive(
        read_messages(spark, data_dir),
        read_cities(spark, data_dir),
        read_observations(spark, data_dir),
    )
