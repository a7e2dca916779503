"""Pairwise cross-product sums of many series, computed by tiled matrix multiplication.

A self-join on date would shuffle one row per pair of series and date.
Instead, series are hashed into tiles and time is split into blocks. Each task multiplies two tiles
over one block, using matrices of bounded size, and only the partial sums are aggregated afterwards.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, greatest, least, lit, pmod, sequence

from meteo_spark.operators.series import block_id

SERIES_PER_TILE = 128

_SUMS = ("n", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")


def pair_sums(
    values: DataFrame, n_series: int, series_per_tile: int = SERIES_PER_TILE
) -> DataFrame:
    """Compute sums over the shared positions of each pair of overlapping series ``a <= b``.

    ``values`` has one ``value`` per ``series`` (string) and ``position`` (integer), and about
    ``n_series`` series. The result has ``a``, ``b``, the number of shared positions ``n``,
    ``sum_a``, ``sum_b``, ``sum_aa``, ``sum_bb`` and ``sum_ab``.
    """

    def multiply_tiles(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        def to_dense(tile: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            rows = block[block["tile"] == tile]
            matrix = rows.pivot(
                index="position", columns="series", values="value"
            ).reindex(block["position"].unique())
            return (
                matrix.columns.to_numpy(),
                matrix.fillna(0.0).to_numpy(float),
                matrix.notna().to_numpy(float),
            )

        def sum_products(left: tuple, right: tuple) -> pd.DataFrame:
            (names_a, a, mask_a), (names_b, b, mask_b) = left, right
            sums = (
                mask_a.T @ mask_b,
                a.T @ mask_b,
                mask_a.T @ b,
                (a * a).T @ mask_b,
                mask_a.T @ (b * b),
                a.T @ b,
            )
            i, j = np.nonzero((sums[0] > 0) & (names_a[:, None] <= names_b[None, :]))
            sum_columns = {
                name: matrix[i, j] for name, matrix in zip(_SUMS, sums, strict=True)
            }
            return pd.DataFrame({"a": names_a[i], "b": names_b[j], **sum_columns})

        low, high = to_dense(key[0]), to_dense(key[1])
        return (
            sum_products(low, low)
            if key[0] == key[1]
            else pd.concat([sum_products(low, high), sum_products(high, low)])
        )

    n_tiles = max(1, math.ceil(n_series / series_per_tile))
    tiled = values.withColumn("tile", pmod(F.hash("series"), lit(n_tiles)))
    tile_pairs = tiled.withColumn(
        "partner", explode(sequence(lit(0), lit(n_tiles - 1)))
    ).select(
        least("tile", "partner").alias("low_tile"),
        greatest("tile", "partner").alias("high_tile"),
        block_id("position").alias("block"),
        "tile",
        "series",
        "position",
        "value",
    )
    schema = ", ".join(["a string", "b string", *(f"{name} double" for name in _SUMS)])
    partial_sums = tile_pairs.groupBy("low_tile", "high_tile", "block").applyInPandas(
        multiply_tiles, schema
    )
    return partial_sums.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in _SUMS)
    )
