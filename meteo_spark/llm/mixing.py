"""Mix sources to target weights using systematic sampling.

Each document's expected copy count is ``target / source_size``. The cumulative sum of these counts, shifted
by one random offset per source, assigns each document an interval, and the document is emitted once per
integer in that interval. Its copy count is therefore the expected count rounded down or up. Documents are
sorted by size, which keeps each source's sampled word count within its longest document's size of the target.

Sizes are word counts, split on ASCII whitespace. A null source is treated like any other source.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    regexp_count,
    try_divide,
    when,
    zeroifnull,
)

from meteo_spark.llm.rows import (
    join_decisions,
    one_per_row,
    row_key,
    uniform,
    with_running_totals,
)
from meteo_spark.llm.tables import read_table
from meteo_spark.operators.joins import broadcast_if_small, null_safe_join
from meteo_spark.storage import materialize

_WORD = r"[^\x20\x09-\x0D]+"

# Decimal sums are exact, so interval boundaries don't depend on partitioning.
_COPIES_TYPE = "decimal(28, 12)"


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = with_running_totals(
        docs.select("source").distinct(),
        [asc_nulls_last("source")],
        place=one_per_row(),
    )
    weight = get(
        lit([float(weight) for weight in cycle]),
        (col("place") % len(cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def _with_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` word count by water-filling until the budget is spent or all sources are capped."""
    cap = max_copies * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * col("weight")
        remaining_budget, uncapped_weight = sources.agg(
            budget_share * F.sum("source_size")
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", least(cap.cast("double"), words_per_weight * col("weight"))
            )
        words_per_weight = remaining_budget / uncapped_weight


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with each row's ``key``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``weights`` has the columns ``source`` and ``weight``; missing sources get weight 0. A budget of ``budget_share``
    times the total word count is allocated by weight. Targets are capped at ``max_copies`` times the source size,
    and the excess is redistributed to the other sources by weight. Sources without words are not sampled.
    """
    word_count = zeroifnull(regexp_count("text", lit(_WORD))).cast("bigint")
    doc_sizes = materialize(
        docs.select(
            row_key("source", "text").alias("key"), "source", word_count.alias("size")
        )
    )
    sources = null_safe_join(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights.groupBy("source").agg(F.sum("weight").cast("double").alias("weight")),
        ["source"],
        "left",
    )
    targets = _with_targets(
        materialize(sources.fillna(0, "weight")), budget_share, max_copies
    )
    sampling_rate = zeroifnull(try_divide("target", "source_size")).cast(_COPIES_TYPE)
    doc_rates = null_safe_join(
        doc_sizes,
        broadcast_if_small(targets.withColumn("expected", sampling_rate)),
        ["source"],
    )
    intervals = with_running_totals(
        doc_rates,
        ["size", uniform(seed, "key"), "key"],
        ["source"],
        before=col("expected"),
    )
    start = col("before") + uniform(seed, "source").cast(_COPIES_TYPE)
    copies = (floor(start + col("expected")) - floor(start)).cast("int")
    return intervals.select(
        "key", "source", "size", "source_size", "target", copies.alias("copies")
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Emit each document as many times as :func:`plan_mix` specifies. Copies keep the original id."""
    plan = plan_mix(docs, weights, budget_share, max_copies, seed)
    copy_counts = plan.groupBy("key").agg(
        F.sum("copies").alias("copies"), count("*").alias("n_rows")
    )
    joined = join_decisions(
        docs, row_key("source", "text"), copy_counts.filter("copies > 0")
    )
    copies_per_row = expr("cast((copies + repeat) div n_rows AS int)")
    return joined.select("row", explode(array_repeat(lit(0), copies_per_row))).select(
        "row.*"
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix with round-robin source weights of 5, 2 and 1, reporting words sampled per document as ``taken``."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = plan_mix(docs, assign_cyclic_weights(docs))
    return plan.select(
        "key.doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
