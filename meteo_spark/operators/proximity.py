"""Exact distance joins, implemented as equi-joins on a 3D Cartesian grid of cubic cells.

Euclidean distance never exceeds great-circle distance, so everything within a given radius of a point
lies in the cells that intersect its bounding box for that radius. Only those cells are compared.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from meteo_spark.functions.geo import EARTH_RADIUS_KM, cartesian_km, great_circle_km
from meteo_spark.operators.joins import broadcast_if_small, null_safe_join
from meteo_spark.operators.rows import filter_not_null

NEIGHBOUR_RADIUS_KM = 100.0

_CELL_COLUMNS = ["_x", "_y", "_z"]

# Cell sizes of the nested grids, each a quarter of the previous one. A cell four times the first contains the globe.
_CELL_SIZES_KM = (4096, 1024, 256, 64, 16)


def _with_grid_cells(
    points: DataFrame, cell_size_km: float, radius_km: float = 0.0
) -> DataFrame:
    """Explode each point into one row per grid cell that intersects its bounding box for ``radius_km``."""
    for name, coordinate in zip(_CELL_COLUMNS, cartesian_km("lat", "lon"), strict=True):
        low, high = (
            floor((coordinate + EARTH_RADIUS_KM + sign * radius_km) / cell_size_km)
            for sign in (-1, 1)
        )
        points = points.withColumn(name, explode(sequence(low, high)))
    return points


def _prefix_coordinates(points: DataFrame) -> DataFrame:
    return points.withColumnsRenamed({"lat": "_other_lat", "lon": "_other_lon"})


def _distance_km() -> Column:
    return great_circle_km("lat", "lon", "_other_lat", "_other_lon")


def neighbours(cities: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM) -> DataFrame:
    """Return ``city`` and ``neighbour`` for each pair of distinct cities within the radius, in both directions."""
    points = filter_not_null(cities, "lat", "lon").select("city", "lat", "lon")
    cell_size_km = max(radius_km, 1.0)
    neighbour_cells = _prefix_coordinates(
        _with_grid_cells(points, cell_size_km)
    ).withColumnRenamed("city", "neighbour")
    return (
        _with_grid_cells(points, cell_size_km, radius_km)
        .join(neighbour_cells, _CELL_COLUMNS)
        .filter((col("city") != col("neighbour")) & (_distance_km() <= radius_km))
        .select("city", "neighbour")
    )


def neighbourhoods(cities: DataFrame, radius_km: float) -> DataFrame:
    """Return :func:`neighbours` plus each city paired with itself, materialized and broadcast if small."""
    self_pairs = cities.select("city", col("city").alias("neighbour"))
    return broadcast_if_small(neighbours(cities, radius_km).union(self_pairs))


def with_neighbour_values(
    values: DataFrame, period: str, city_pairs: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add same-period aggregates of ``neighbour_value``, given one ``value`` per ``city`` and ``period``.

    ``city_pairs`` is the output of :func:`neighbourhoods`; cities missing from it are dropped. Values are
    shuffled once, by period, and joined to their neighbours within each partition.
    """
    joined = (
        values.repartition(period)
        .withColumnRenamed("city", "neighbour")
        .join(city_pairs, "neighbour")
    )
    is_self_pair = col("city") == col("neighbour")
    return (
        joined.withColumn("neighbour_value", when(~is_self_pair, col("value")))
        .groupBy("city", period)
        .agg(F.max(when(is_self_pair, col("value"))).alias("value"), *aggregates)
        .filter(col("value").isNotNull())
    )


def _grid_cell_id(cell_size_km: Column | int) -> Column:
    x, y, z = (
        floor((coordinate + EARTH_RADIUS_KM) / cell_size_km)
        for coordinate in cartesian_km("lat", "lon")
    )
    return (x * 1024 + y) * 1024 + z


def nearest_candidates(
    points: DataFrame, cities: DataFrame, slack_km: float
) -> DataFrame:
    """Pair each distinct point with the cities that may be within ``slack_km`` of its minimum distance, or with nulls.

    This is a branch-and-bound search from coarse cells to fine ones. One city per cell gives an upper bound on the
    distance, and the bounding box of its cities a lower bound. Cells that can't contain the nearest city are pruned.
    """
    city_points = filter_not_null(cities, "lat", "lon").select("city", "lat", "lon")
    coordinates = cartesian_km("lat", "lon")
    city_levels = city_points.withColumns(
        dict(zip(_CELL_COLUMNS, coordinates))
    ).withColumn("_edge", explode(lit(list(_CELL_SIZES_KM))))
    parent_cell = _grid_cell_id(4 * col("_edge")).alias("_cube")
    child_cell = _grid_cell_id(col("_edge")).alias("_inner")
    cell_bounds = broadcast_if_small(
        city_levels.groupBy("_edge", parent_cell, child_cell).agg(
            *(F.min(axis).alias(f"_low{axis}") for axis in _CELL_COLUMNS),
            *(F.max(axis).alias(f"_high{axis}") for axis in _CELL_COLUMNS),
            *(
                F.min(struct(*_CELL_COLUMNS))[axis].alias(f"_one{axis}")
                for axis in _CELL_COLUMNS
            ),
        )
    )
    axis_gaps = (
        greatest(col(f"_low{axis}") - col(axis), col(axis) - col(f"_high{axis}"))
        for axis in _CELL_COLUMNS
    )
    lower_bound = sqrt(sum(greatest(gap, lit(0.0)) ** 2 for gap in axis_gaps))
    representative_distance = sqrt(
        sum((col(f"_one{axis}") - col(axis)) ** 2 for axis in _CELL_COLUMNS)
    )
    upper_bound = F.min(representative_distance).over(
        Window.partitionBy(*points.columns)
    )

    candidates = points.withColumns(
        {
            **dict(zip(_CELL_COLUMNS, coordinates)),
            "_cube": _grid_cell_id(4 * _CELL_SIZES_KM[0]),
        }
    )
    for cell_size_km in _CELL_SIZES_KM:
        expanded = null_safe_join(
            candidates,
            cell_bounds.filter(col("_edge") == cell_size_km),
            ["_cube"],
            "left",
        )
        pruned = expanded.withColumn(
            "_too_far", (lower_bound > upper_bound + slack_km).eqNullSafe(True)
        ).filter("NOT _too_far")
        candidates = pruned.select(
            *points.columns, *_CELL_COLUMNS, col("_inner").alias("_cube")
        )
    city_cells = _prefix_coordinates(
        city_points.withColumn("_cube", _grid_cell_id(_CELL_SIZES_KM[-1]))
    )
    return null_safe_join(candidates, city_cells, ["_cube"], "left")


def with_nearest_city(
    points: DataFrame, cities: DataFrame, decimals: int = 3
) -> DataFrame:
    """Add the nearest ``city``, at any distance, and its ``distance_km`` to distinct rows with coordinates.

    Distances are rounded to ``decimals`` places, and ties are broken by the lowest city code.
    """
    candidate = when(
        col("city").isNotNull(),
        struct(F.round(_distance_km(), decimals).alias("distance_km"), "city"),
    )
    return (
        nearest_candidates(points, cities, 2 * 10.0**-decimals)
        .groupBy(*points.columns)
        .agg(F.min(candidate).alias("_nearest"))
        .select(*points.columns, "_nearest.city", "_nearest.distance_km")
    )
