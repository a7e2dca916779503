"""Row ordering, numbering and sampling with built-in functions, deterministic across runs and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    crc32,
    isnull,
    lit,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from meteo_spark.operators.joins import broadcast_if_small, null_safe_join
from meteo_spark.storage import materialize

# Skew threshold: keys with more rows than this are numbered across multiple tasks instead of one.
REPEATS_PER_TASK = 1000


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2.0**52


def is_held_out(n_folds: int, fold: int = 2) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``; false for null ids."""
    return (crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_key(*content_cols: str) -> Column:
    """Build a compact key from ``doc_id`` and a null-aware hash of ``content_cols``."""
    return struct(
        "doc_id", xxhash64(*content_cols, *map(isnull, content_cols)).alias("content")
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Add a column per keyword argument with its sum over all preceding rows of the same ``group_by`` group.

    Unlike a plain window, this does not require a group to fit in one task. Rows are range-partitioned, summed
    within each partition, and offset by the total of earlier partitions. At most one group continues into a
    partition, so there is at most one offset per partition. Each total has the data type of its measure.

    Ties are ordered arbitrarily. A range boundary can split tied rows only by input partition id, so a
    retried task assigns them to the same ranges regardless of the order in which it receives its rows.
    """
    ranged_df = df.withColumn("_range", spark_partition_id()).repartitionByRange(
        *group_by, *order_by, "_range"
    )
    base_df = materialize(ranged_df.withColumn("_range", spark_partition_id()))
    base_df, keys = base_df.withColumns(measures), ["_range", *group_by]

    def prefix_sum(name: str, window: Window) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.sum(name).over(preceding).cast(base_df.schema[name].dataType)

    group_window = Window.partitionBy(*group_by).orderBy("_range")
    local_window = Window.partitionBy(*keys).orderBy(*order_by)
    offset_cols = {name: f"_carried_{name}" for name in measures}
    totals_df = base_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets_df = totals_df.select(
        *keys,
        *(
            prefix_sum(name, group_window).alias(col)
            for name, col in offset_cols.items()
        ),
    )
    joined_df = null_safe_join(
        base_df,
        broadcast(offsets_df.dropna(subset=list(offset_cols.values()))),
        keys,
        "left",
    )
    sums = {
        name: zeroifnull(col) + zeroifnull(prefix_sum(name, local_window))
        for name, col in offset_cols.items()
    }
    return joined_df.withColumns(sums).drop("_range", *offset_cols.values())


def one_per_row() -> Column:
    """Return a literal 1, whose exclusive running total is the zero-based row number."""
    return lit(1).cast("bigint")


def join_decisions(
    docs_df: DataFrame, key: Column, decisions_df: DataFrame
) -> DataFrame:
    """Join ``decisions_df``, which has one row per ``key`` with its ``n_rows``, back to the full documents.

    The original row is returned in the ``row`` struct, and ``repeat`` is its zero-based row number within the key.
    This takes one shuffle. Only skewed keys with more than ``REPEATS_PER_TASK`` rows are numbered separately,
    using range partitioning.
    """

    def join_and_number_rows(df: DataFrame) -> DataFrame:
        row_index = (
            row_number().over(Window.partitionBy("key").orderBy("key")) - one_per_row()
        )
        return df.join(decisions_df, "key").withColumn("repeat", row_index)

    keyed_df, decisions_df = docs_df.select(
        key.alias("key"), struct("*").alias("row")
    ), materialize(decisions_df)
    skewed_keys_df = decisions_df.filter(F.col("n_rows") > REPEATS_PER_TASK)
    if skewed_keys_df.isEmpty():
        return join_and_number_rows(keyed_df)
    hashes_df = broadcast_if_small(skewed_keys_df.select(xxhash64("key").alias("hash")))
    skewed_df, regular_df = (
        keyed_df.join(hashes_df, xxhash64("key") == F.col("hash"), how)
        for how in ("left_semi", "left_anti")
    )
    numbered_df = with_running_totals(skewed_df, ["key"], ["key"], repeat=one_per_row())
    return join_and_number_rows(regular_df).unionByName(
        null_safe_join(numbered_df, decisions_df, ["key"])
    )
