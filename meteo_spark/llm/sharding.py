"""Partition an ordered corpus into contiguous shards, minimizing the size of the largest shard.

Documents with identical text form a group, which is never split; null is treated as the empty string. Groups
are ordered by their minimum id and assigned consecutive byte ranges. A binary search finds the smallest
capacity at which greedy packing fits in the requested number of shards, and the corpus is split accordingly.

The search avoids collecting all groups. It treats any offset not inside a known group as a valid boundary,
collects the groups around the candidate boundaries, and repeats. This relaxation can only lower the capacity,
so a plan whose boundaries are all verified is optimal. Tasks run only built-in functions.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    expr,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from meteo_spark.llm.rows import (
    join_decisions,
    one_per_row,
    row_key,
    with_running_totals,
)
from meteo_spark.llm.tables import read_table
from meteo_spark.operators.joins import broadcast_if_small, null_safe_join
from meteo_spark.storage import materialize

ROW_OVERHEAD_BYTES = 16


class _GroupOffsetIndex:
    """An index of the groups collected so far, stored as byte ranges between 0 and ``total``."""

    def __init__(self, total: int, n_rows: int):
        self.total = total
        self.rows_before = {0: 0, total: n_rows}
        self.ends: dict[int, int] = {}
        self._starts: list[int] = []

    def add(self, groups: Iterable[Row]) -> None:
        for start, end, first_row, end_row in groups:
            self.ends[start] = end
            self.rows_before |= {start: first_row, end: end_row}
        self._starts = sorted(self.ends)

    def cut_before(self, offset: int) -> int:
        """Return the nearest boundary at or before ``offset`` that does not split a known group."""
        offset = min(max(offset, 0), self.total)
        index = bisect_right(self._starts, offset) - 1
        return (
            self._starts[index]
            if index >= 0 and offset < self.ends[self._starts[index]]
            else offset
        )

    def cut_after(self, offset: int) -> int:
        """Return the nearest boundary at or after ``offset`` that does not split a known group."""
        boundary = self.cut_before(offset)
        return self.ends[boundary] if boundary < offset < self.total else boundary


def _find_min_capacity(index: _GroupOffsetIndex, n_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(n_shards):
            offset = index.cut_before(offset + capacity)
        return offset == index.total

    return bisect_left(range(index.total), True, key=is_feasible)


def _find_shard_starts(
    index: _GroupOffsetIndex, n_shards: int, capacity: int
) -> list[int]:
    """Return the start offset of each shard such that none exceeds ``capacity``.

    Greedy packing would leave the last shards underfilled. Where the capacity allows, each shard instead takes
    an equal share of the remaining bytes, excluding groups large enough to need their own shard.
    """
    min_starts = [index.total]
    max_starts = [index.total]
    for _ in range(n_shards - 1):
        min_starts.append(index.cut_after(min_starts[-1] - capacity))
        max_starts.append(index.cut_before(max_starts[-1] - 1))
    large_groups = {
        start: end - start
        for start, end in index.ends.items()
        if (end - start) * n_shards > index.total
    }
    starts = [0]
    for n_remaining in range(n_shards - 1, 0, -1):
        offset = starts[-1]
        large_sizes = [size for start, size in large_groups.items() if start >= offset]
        target = offset + (index.total - offset - sum(large_sizes)) // max(
            n_remaining + 1 - len(large_sizes), 1
        )
        nearest = min(
            index.cut_before(target),
            index.cut_after(target),
            key=lambda boundary: abs(boundary - target),
        )
        lower_bound = max(min_starts[n_remaining], index.cut_after(offset + 1))
        starts.append(
            max(
                lower_bound,
                min(
                    nearest,
                    max_starts[n_remaining],
                    index.cut_before(offset + capacity),
                ),
            )
        )
    return starts


def _collect_groups_near_offsets(
    groups_df: DataFrame, offsets: Iterable[int], page_bytes: int
) -> list[Row]:
    """Collect the groups that overlap the page containing each offset or an adjacent page."""
    pages = ", ".join(
        f"{page}L"
        for page in {
            offset // page_bytes + step for offset in offsets for step in (-1, 0, 1)
        }
    )
    first_page = f"start div {page_bytes}"
    last_page = f"stop div {page_bytes}"
    spans_page = f"{last_page} - {first_page} > 1 AND exists(array({pages}), page -> page BETWEEN {first_page} AND {last_page})"
    return groups_df.filter(
        f"{first_page} IN ({pages}) OR {last_page} IN ({pages}) OR ({spans_page})"
    ).collect()


def _find_shard_start_rows(
    offsets_df: DataFrame, n_shards: int, page_bytes: int
) -> list[int]:
    """Return the global position of each shard's first row."""
    groups_df = offsets_df.groupBy("text_hash").agg(
        F.min("offset").alias("start"),
        F.max(col("offset") + col("size")).alias("stop"),
        F.min("position").alias("first_row"),
        F.max(col("position") + 1).alias("end_row"),
    )
    groups_df = materialize(groups_df.drop("text_hash"))
    index = _GroupOffsetIndex(
        *groups_df.agg(zeroifnull(F.max("stop")), zeroifnull(F.max("end_row"))).first()
    )
    while True:
        starts = _find_shard_starts(
            index, n_shards, _find_min_capacity(index, n_shards)
        )
        unverified_starts = [
            start for start in starts if start not in index.rows_before
        ]
        if not unverified_starts:
            return [index.rows_before[start] for start in starts]
        index.add(
            _collect_groups_near_offsets(groups_df, unverified_starts, page_bytes)
        )


def _build_shard_expr(start_rows: Sequence[int], low: int, high: int) -> str:
    if high - low == 1:
        return str(low)
    mid = (low + high) // 2
    left_expr = _build_shard_expr(start_rows, low, mid)
    right_expr = _build_shard_expr(start_rows, mid, high)
    return f"if(position < {start_rows[mid]}, {left_expr}, {right_expr})"


def plan_shards(
    docs_df: DataFrame, n_shards: int = 40, page_bytes: int = 1 << 19
) -> DataFrame:
    """Return each row's ``key``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (zero-based index in the shard).

    ``size`` is the text's UTF-8 byte length plus 16. Null ids sort first, and duplicate rows get consecutive slots.
    A shard is empty only if there are fewer groups than shards. Each search iteration collects up to three
    pages of ``page_bytes`` per shard, each with at most one group per 16 bytes, regardless of corpus size.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    text_bytes = coalesce("text", lit("")).cast("binary")
    sizes_df = docs_df.select(
        row_key("text").alias("key"),
        (octet_length(text_bytes).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    sizes_df = materialize(sizes_df)
    groups_df = sizes_df.groupBy("text_hash").agg(
        F.min("key.doc_id").alias("least_id"), count("*").alias("n_rows")
    )
    joined_df = null_safe_join(
        sizes_df,
        broadcast_if_small(groups_df.filter("n_rows > 1")),
        ["text_hash"],
        "left",
    )
    order_by = [coalesce("least_id", "key.doc_id"), "text_hash", "key"]
    offsets_df = with_running_totals(
        joined_df, order_by, offset=col("size"), position=one_per_row()
    )

    start_rows = _find_shard_start_rows(offsets_df, n_shards, page_bytes)
    slot = expr(f"position - array({', '.join(map(str, start_rows))})[shard]")
    sharded_df = offsets_df.withColumn(
        "shard", expr(_build_shard_expr(start_rows, 0, n_shards))
    )
    return sharded_df.select("key", "size", "text_crc32", "shard", slot.alias("slot"))


def with_shards(docs_df: DataFrame, n_shards: int = 40) -> DataFrame:
    """Add the ``shard`` and ``slot`` columns assigned by :func:`plan_shards` to the documents."""
    min_aggs = F.min("shard").alias("shard"), F.min("slot").alias("slot")
    assignments_df = (
        plan_shards(docs_df, n_shards)
        .groupBy("key")
        .agg(*min_aggs, count("*").alias("n_rows"))
    )
    sharded_row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("slot") + col("repeat"))
    )
    return (
        join_decisions(docs_df, row_key("text"), assignments_df)
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order yields slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)


def run_minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 40 shards of approximately equal byte size.

    ``grown_shard`` is null because all boundaries are recomputed when the shard count changes.
    """
    plan_df = plan_shards(read_table(spark, data_dir, "documents"))
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return plan_df.select(
        "key.doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
