"""Multivariate outlier scoring of observations, to detect faulty sensors.

Each city and season has a profile: the means and covariances of all measures. The score is the
Mahalanobis distance from that profile, so 25 degrees in July is an outlier if dew point, soil and apparent
temperature all read 10. Profiles are aggregated from per-task partial sums. Rows are then cogrouped
with their profile in a single shuffle, with large groups salted into parts of bounded size.
"""

import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from meteo_spark.functions.calendar import season_name
from meteo_spark.operators.joins import broadcast_if_small, null_safe_join
from meteo_spark.quality.archive import physical_limits
from meteo_spark.schemas import MEASURES
from meteo_spark.sources.datasets import read_observations
from meteo_spark.storage import materialize

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GROUP_KEYS = ["city", "season"]
_SUMS_SCHEMA = "city string, season string, n_rows bigint, sums binary"
_SCORES_SCHEMA = (
    "city string, time timestamp_ntz, season string, score double, max_sigmas double, "
    "suspect_measure string, suspect_value double, n_impossible int"
)
_TASKS_PER_MERGE = 512

# Added to the diagonal of the correlation matrix, since some measures are nearly collinear.
_RIDGE = 0.01

_LEAST, _GREATEST = np.array(
    [physical_limits(measure) for measure in MEASURES], dtype=float
).T
_AMOUNT_INDICES = [
    index for index, measure in enumerate(MEASURES) if measure.endswith(("_mm", "_cm"))
]
_ANGLE_INDICES = [
    index
    for index, measure in enumerate(MEASURES)
    if measure.startswith("wind_direction")
]
_MEASURE_OF_FEATURE = np.array([*range(len(MEASURES)), *_ANGLE_INDICES])
_N_FEATURES = len(_MEASURE_OF_FEATURE)


def _distance_outside_limits(values: np.ndarray) -> np.ndarray:
    """Return how far each value lies outside its physical limits, or 0 if it doesn't."""
    return np.fmax(np.fmax(_LEAST - values, values - _GREATEST), 0.0)


def _build_features(values: np.ndarray) -> np.ndarray:
    """Build the feature matrix, taking cube roots of amounts and encoding directions as sine and cosine.

    An out-of-range direction maps far off the unit circle instead of wrapping around.
    """
    features = values.copy()
    features[:, _AMOUNT_INDICES] = np.cbrt(values[:, _AMOUNT_INDICES])
    angles = np.radians(values[:, _ANGLE_INDICES])
    radius = 1 + _distance_outside_limits(values)[:, _ANGLE_INDICES]
    features[:, _ANGLE_INDICES] = radius * np.sin(angles)
    return np.hstack([features, radius * np.cos(angles)])


def _iter_groups(
    batches: Iterator[pd.DataFrame],
) -> Iterator[tuple[tuple[str, str], pd.DataFrame]]:
    for batch in batches:
        yield from batch.groupby(_GROUP_KEYS, sort=False)


def _cross_product_sums(rows: pd.DataFrame) -> np.ndarray:
    """Sum the cross products of the features and their non-null indicators. Out-of-range values count as missing."""
    values = rows[list(MEASURES)].to_numpy(float)
    features = _build_features(
        np.where(_distance_outside_limits(values) > 0, np.nan, values)
    )
    augmented = np.hstack([np.nan_to_num(features), ~np.isnan(features)])
    return augmented.T @ augmented


def _compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for key, chunks in groupby(_iter_groups(batches), itemgetter(0)):
        n_rows, sums = 0, 0.0
        for _, rows in chunks:
            n_rows = n_rows + len(rows)
            sums = sums + _cross_product_sums(rows)
        yield pd.DataFrame(
            [(*key, n_rows, sums.tobytes())], columns=[*_GROUP_KEYS, "n_rows", "sums"]
        )


def _merge_partial_sums(key: tuple, partials: pd.DataFrame) -> pd.DataFrame:
    sums = sum(map(np.frombuffer, partials["sums"]))
    return pd.DataFrame(
        [(*key[:2], partials["n_rows"].sum(), sums.tobytes())],
        columns=[*_GROUP_KEYS, "n_rows", "sums"],
    )


def _fit_profile(key: tuple, partials: pd.DataFrame) -> pd.DataFrame:
    """Compute a group's means, standard deviations and inverse correlation matrix, stacked as rows."""
    sums = sum(map(np.frombuffer, partials["sums"])).reshape(
        2, _N_FEATURES, 2, _N_FEATURES
    )
    products = sums[0, :, 0]
    totals = sums[0, :, 1]
    counts = sums[1, :, 1]
    n = np.maximum(counts.diagonal(), 1)
    mean = totals.diagonal() / n
    centred = (
        products - totals * mean - (totals * mean).T + counts * np.outer(mean, mean)
    )
    has_variance = centred.diagonal() > 1e-10 * products.diagonal()
    stddev = np.sqrt(np.where(has_variance, centred.diagonal() / n, 1.0))
    correlation = centred / np.outer(stddev * np.sqrt(n), stddev * np.sqrt(n))
    np.fill_diagonal(correlation, 1 + _RIDGE)
    profile = np.vstack([mean, stddev, np.linalg.inv(correlation)])
    return pd.DataFrame(
        [(*key, partials["n_rows"].sum(), profile.tobytes())],
        columns=[*_GROUP_KEYS, "n_rows", "profile"],
    )


def _impute_missing(z_scores: np.ndarray, precision: np.ndarray) -> np.ndarray:
    """Impute missing features with their conditional mean given the others, which adds nothing to the distance."""
    is_missing = np.isnan(z_scores)
    imputed = np.nan_to_num(z_scores)
    precision_weighted = imputed @ precision
    n_missing = is_missing.sum(axis=1)
    for count in np.unique(n_missing[n_missing > 0]):
        row_idx = np.flatnonzero(n_missing == count)[:, None]
        col_idx = np.nonzero(is_missing[row_idx[:, 0]])[1].reshape(-1, count)
        submatrices = precision[col_idx[:, :, None], col_idx[:, None, :]]
        imputed[row_idx, col_idx] = -np.linalg.solve(
            submatrices, precision_weighted[row_idx, col_idx][..., None]
        )[..., 0]
    return imputed


def _score_observations(rows: pd.DataFrame, profile: bytes) -> pd.DataFrame:
    profile_matrix = np.frombuffer(profile).reshape(-1, _N_FEATURES)
    mean = profile_matrix[0]
    stddev = profile_matrix[1]
    precision = profile_matrix[2:]
    values = rows[list(MEASURES)].to_numpy(float)
    z_scores = (_build_features(values) - mean) / stddev
    is_present = ~np.isnan(z_scores)
    imputed = _impute_missing(z_scores, precision)
    precision_weighted = imputed @ precision
    residual_sigmas = np.where(
        is_present, np.abs(precision_weighted) / np.sqrt(precision.diagonal()), -1.0
    )
    out_of_range = _distance_outside_limits(values) > 0
    suspect_idx = np.where(
        out_of_range.any(axis=1),
        out_of_range.argmax(axis=1),
        _MEASURE_OF_FEATURE[residual_sigmas.argmax(axis=1)],
    )
    n_present = np.where(is_present.any(axis=1), is_present.sum(axis=1), np.nan)
    return rows[["city", "time", "season"]].assign(
        score=np.sqrt(np.abs((precision_weighted * imputed).sum(axis=1)) / n_present),
        max_sigmas=np.where(
            is_present.any(axis=1), residual_sigmas.max(axis=1), np.nan
        ),
        suspect_measure=np.where(
            is_present.any(axis=1), np.array(MEASURES, dtype=object)[suspect_idx], None
        ),
        suspect_value=values[np.arange(len(rows)), suspect_idx],
        n_impossible=out_of_range.sum(axis=1).astype("int32"),
    )


def _score_cogroup(rows: pd.DataFrame, profiles: pd.DataFrame) -> pd.DataFrame:
    return _score_observations(rows, profiles["profile"][0])


def unusual_observations(
    observations: DataFrame, threshold_sigmas: float = 8.0, rows_per_part: int = 20_000
) -> DataFrame:
    """Return each observation's outlier ``score``: about 1 or less if typical, and null if it has no measures.

    ``n_impossible`` counts values outside their physical limits. ``suspect_measure`` is one of these,
    or otherwise the measure with the largest residual when predicted from the others; ``max_sigmas`` is that
    largest residual in standard deviations. ``is_unusual`` flags an out-of-range value or a residual above
    ``threshold_sigmas``. Rows with a null time are compared with each other under the season ``unknown``.

    Each task scores about ``rows_per_part`` rows at a time.
    """
    season = coalesce(season_name("time"), lit("unknown"))
    with_season = observations.select("city", "time", season.alias("season"), *MEASURES)
    partial_sums = with_season.sortWithinPartitions(*_GROUP_KEYS).mapInPandas(
        _compute_partial_sums, _SUMS_SCHEMA
    )
    profiles = materialize(
        partial_sums.withColumn("tasks", floor(spark_partition_id() / _TASKS_PER_MERGE))
        .groupBy(*_GROUP_KEYS, "tasks")
        .applyInPandas(_merge_partial_sums, _SUMS_SCHEMA)
        .groupBy(*_GROUP_KEYS)
        .applyInPandas(
            _fit_profile, "city string, season string, n_rows bigint, profile binary"
        )
    )

    with_part_counts = profiles.withColumn(
        "n_parts", ceil(col("n_rows") / rows_per_part)
    )
    replicated_profiles = with_part_counts.select(
        *_GROUP_KEYS,
        "profile",
        explode(sequence(lit(0), col("n_parts") - 1)).alias("part"),
    )
    hashed = with_season.withColumn("part", xxhash64("time", spark_partition_id()))
    joined = null_safe_join(
        hashed,
        broadcast_if_small(with_part_counts.select(*_GROUP_KEYS, "n_parts")),
        _GROUP_KEYS,
    )
    salted_groups = joined.withColumn("part", pmod("part", "n_parts")).groupBy(
        *_GROUP_KEYS, "part"
    )
    scores = salted_groups.cogroup(
        replicated_profiles.groupBy(*_GROUP_KEYS, "part")
    ).applyInPandas(_score_cogroup, _SCORES_SCHEMA)
    is_unusual = (col("n_impossible") > 0) | coalesce(
        col("max_sigmas") > threshold_sigmas, lit(False)
    )
    return scores.withColumn("is_unusual", is_unusual)


def run_unusual_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate outlier score for every observation, relative to its city and season."""
    return unusual_observations(read_observations(spark, data_dir))
