"""Test the generic operators against brute-force reference implementations."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteo_spark.operators import series
from meteo_spark.operators.components import connected_components
from meteo_spark.operators.crossproducts import pair_sums
from meteo_spark.operators.eigen import leading_eigenvectors
from meteo_spark.operators.joins import full_outer_join_all
from meteo_spark.operators.proximity import (
    nearest_candidates,
    neighbours,
    with_nearest_city,
)
from meteo_spark.operators.ranking import top_k_by_threshold
from meteo_spark.operators.regression import least_squares
from tests.tables import assert_same_rows, collect_tuples


@pytest.fixture
def dice():
    return random.Random(11)


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    hav = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(hav, 1)))


def make_clustered_points(rng, count):
    """Generate random (lat, lon) points clustered near the North Pole, the antimeridian and (0, 0)."""
    centres = rng.choices([(89.0, 0.0, 180), (-20.0, 180.0, 1), (0.0, 0.0, 1)], k=count)
    points = (
        (lat + rng.uniform(-1, 1), lon + rng.uniform(-spread, spread))
        for lat, lon, spread in centres
    )
    return [(lat, (lon + 180) % 360 - 180) for lat, lon in points]


@pytest.mark.parametrize("k", [1, 3])
def test_top_k_by_threshold_keeps_ties_and_nulls_by_rank(spark, dice, k):
    rows = [
        (
            dice.choice([*"abcdefghijkl", None]),
            dice.choice([1.0, 2.0, 3.0, 4.0, None, None]),
        )
        for _ in range(70)
    ]

    def rank(key, value):
        return 1 + sum(
            other is not None and (value is None or other > value)
            for group, other in rows
            if group == key
        )

    result_df = top_k_by_threshold(
        spark.createDataFrame(rows, "key string, value double"), "value", k, ["key"]
    )
    assert_same_rows(result_df.collect(), [row for row in rows if rank(*row) <= k])


def test_full_outer_join_all_matches_null_keys(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "key string, x int")
    right = spark.createDataFrame([("b", 3), (None, 4)], "key string, y int")
    assert_same_rows(
        full_outer_join_all([left, right], ["key"]).collect(),
        [("a", 1, None), ("b", None, 3), (None, 2, 4)],
    )


def test_preceding_max_carries_across_empty_blocks(spark, dice):
    key_positions = [
        (key, pos) for key in ("a", None) for pos in dice.sample(range(-99, 99), 30)
    ]
    rows = [
        (*key_position, dice.choice([None, dice.randrange(99)]))
        for key_position in key_positions
    ]
    df = spark.createDataFrame(rows, "key string, at int, value int")
    result_df = series.with_preceding_max(
        df, "earlier", "value", ["key"], ["at"], series.block_id("at", 7)
    )

    def get_preceding_max(key, pos, _):
        values = (
            value
            for row_key, row_pos, value in rows
            if row_key == key and row_pos < pos and value is not None
        )
        return max(values, default=None)

    assert_same_rows(
        result_df.collect(), [(*row, get_preceding_max(*row)) for row in rows]
    )


def test_rolling_aggregates_cross_block_boundaries(spark, dice):
    boundaries = (-series.POSITIONS_PER_BLOCK, 0, series.POSITIONS_PER_BLOCK)
    rows = [
        ("a", boundary + dice.randrange(-9, 9), dice.randrange(9))
        for boundary in boundaries
        for _ in range(15)
    ]
    df = spark.createDataFrame(rows, "key string, at bigint, value int")
    result_df = series.with_rolling_aggregates(
        df, {"total": F.sum("value")}, ["key"], "at", 5
    )
    assert_same_rows(
        result_df.collect(),
        [
            (*row, sum(v for _, pos, v in rows if 0 <= row[1] - pos <= 5))
            for row in rows
        ],
    )


def test_merges_nested_and_nearby_spans(spark):
    spans_df = spark.createDataFrame(
        [(0, 10), (2, 3), (12, 12), (12, 12), (15, 16)], "first int, last int"
    )
    assert collect_tuples(series.merge_spans(spans_df, [], 2, F.count("*"))) == [
        (0, 12, 4),
        (15, 16, 1),
    ]


@pytest.mark.parametrize("radius_km", [0.0, 100.0, 15000.0])
def test_neighbours_match_brute_force_worldwide(spark, dice, radius_km):
    points = {
        f"c{index}": point
        for index, point in enumerate(
            make_clustered_points(dice, 40) + [(5.0, 5.0)] * 2
        )
    }
    rows = [(city, *point) for city, point in points.items()] + [
        ("unplaced", None, 0.0)
    ]
    result_df = neighbours(
        spark.createDataFrame(rows, "city string, lat double, lon double"), radius_km
    )
    expected = [
        (a, b)
        for a, b in itertools.permutations(points, 2)
        if haversine_km(points[a], points[b]) <= radius_km
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("n_cities", [0, 1, 40])
def test_finds_nearest_city_at_any_distance(spark, dice, n_cities):
    cities = [
        (f"c{index}", *point)
        for index, point in enumerate(make_clustered_points(dice, n_cities) * 2)
    ]
    points = make_clustered_points(dice, 30) + [
        (dice.uniform(-90, 90), dice.uniform(-180, 180)) for _ in range(30)
    ]
    result_df = with_nearest_city(
        spark.createDataFrame(points, "lat double, lon double"),
        spark.createDataFrame(cities, "city string, lat double, lon double"),
    )

    def find_nearest(point):
        return min(
            ((round(haversine_km(point, coords), 3), city) for city, *coords in cities),
            default=(None, None),
        )[::-1]

    assert_same_rows(
        result_df.collect(), [(*point, *find_nearest(point)) for point in points]
    )


def test_nearest_candidates_are_pruned_for_distant_points(spark, dice):
    cities = [
        (f"c{index}", dice.uniform(42, 46), dice.uniform(19, 23))
        for index in range(400)
    ]
    points = [(dice.uniform(40, 42), dice.uniform(-75, -73)) for _ in range(50)]
    input_dfs = spark.createDataFrame(points, ["lat", "lon"]), spark.createDataFrame(
        cities, ["city", "lat", "lon"]
    )
    candidates = set(
        nearest_candidates(*input_dfs, slack_km=0.002)
        .select("lat", "lon", "city")
        .collect()
    )
    assert candidates >= {
        (*point, min(cities, key=lambda row: haversine_km(point, row[1:]))[0])
        for point in points
    }
    assert len(candidates) < 0.02 * len(points) * len(cities)


def test_connected_components_of_chain_star_and_random_graphs(spark, dice):
    shuffled = dice.sample(range(200, 300), 100)
    edges = [
        *itertools.pairwise(range(100)),
        *itertools.pairwise(shuffled),
        *((399, leaf) for leaf in range(300, 350)),
    ]
    edges += [
        (dice.randrange(400, 500), dice.randrange(400, 500)) for _ in range(60)
    ] + [(7, 7), (1, 0), (0, 1)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_same_rows(
        result_df.collect(),
        [
            (node, min(nodes))
            for node, nodes in components.items()
            if node != min(nodes)
        ],
    )


@pytest.mark.parametrize("series_per_tile", [2, 128])
def test_pair_sums_match_self_join(spark, dice, series_per_tile):
    values = {
        name: {
            pos: dice.uniform(-5, 5) for pos in dice.sample(range(-3000, 6000, 500), 5)
        }
        for name in "abcdefŽ"
    }
    rows = [
        (name, pos, value)
        for name, series_values in values.items()
        for pos, value in series_values.items()
    ]
    expected = []
    for a, b in itertools.combinations_with_replacement(values, 2):
        if shared_positions := sorted(values[a].keys() & values[b].keys()):
            x, y = (
                np.array([values[name][pos] for pos in shared_positions])
                for name in (a, b)
            )
            expected.append(
                (
                    a,
                    b,
                    float(len(shared_positions)),
                    x.sum(),
                    y.sum(),
                    x @ x,
                    y @ y,
                    x @ y,
                )
            )
    df = spark.createDataFrame(rows, "series string, position int, value double")
    assert_same_rows(pair_sums(df, len(values), series_per_tile).collect(), expected)


@pytest.mark.parametrize(
    ("size", "rank"), [(20, 0), (20, 1), (20, 20), (60, 1), (60, 50)]
)
def test_leading_eigenvectors_for_any_matrix_rank(spark, size, rank):
    factors = (
        np.random.default_rng(3).normal(size=(rank, size))
        * 0.85 ** np.arange(rank)[:, None]
    )
    matrix = factors.T @ factors
    rows = np.vstack([factors, np.zeros(size)])
    values = [
        (f"{name:02}", position, float(value))
        for (position, name), value in np.ndenumerate(rows)
    ]
    actual = collect_tuples(
        leading_eigenvectors(
            spark.createDataFrame(values, "series string, position int, value double"),
            3,
        )
    )
    vectors = np.array([row[3] for row in actual]).reshape(3, size)
    assert (vectors.sum(axis=1) >= 0).all()
    eigenvalues = np.linalg.eigvalsh(matrix)[::-1][:3]
    assert vectors @ vectors.T == pytest.approx(np.eye(3), abs=1e-6)
    assert vectors @ matrix == pytest.approx(eigenvalues[:, None] * vectors, abs=1e-4)
    variance_ratios = (
        pytest.approx(eigenvalues / matrix.trace(), abs=1e-9) if rank else [None] * 3
    )
    assert [row[2] for row in actual[::size]] == variance_ratios


def test_least_squares_matches_numpy_and_detects_collinearity(spark, dice):
    independent = [
        ("free", dice.uniform(990, 1010), dice.uniform(0, 9), dice.gauss(0, 5))
        for _ in range(50)
    ]
    dependent = [
        ("dependent", x, 0.1 * x + 3, 2 * x + 1) for x in map(float, range(20))
    ]
    constant = [("constant", 0.1, x, x) for x in map(float, range(20))]
    rows = [*independent, *dependent, *constant, ("one", 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "key string, a double, b double, y double")
    fits = {
        fit.key: fit for fit in least_squares(df, "y", ["a", "b"], ["key"]).collect()
    }

    solution, [rss], *_ = np.linalg.lstsq(
        [(1, a, b) for _, a, b, _ in independent], [row[3] for row in independent]
    )
    assert [fits["free"].intercept, *fits["free"].coefficients] == pytest.approx(
        solution
    )
    assert fits["free"].rmse == pytest.approx(math.sqrt(rss / 50))
    assert [key for key, fit in fits.items() if fit.is_unique] == ["free"]
    assert [
        fits["dependent"].intercept,
        *fits["dependent"].coefficients,
    ] == pytest.approx([1, 2, 0])
