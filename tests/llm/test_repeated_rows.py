"""Test data skew: duplicates of one row make up a third of the corpus, yet are fully processed across several tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from meteo_spark.llm.importance import resample
from meteo_spark.llm.mixing import mix, plan_mix, assign_cyclic_weights
from meteo_spark.llm.near_duplicates import split_exact_duplicates
from meteo_spark.llm.rows import (
    REPEATS_PER_TASK,
    join_decisions,
    one_per_row,
    row_key,
    with_running_totals,
)
from meteo_spark.llm.sharding import with_shards
from meteo_spark.session import temporary_settings

N_REPEATS = 2 * REPEATS_PER_TASK
N_ROWS = 3 * N_REPEATS


@pytest.fixture(scope="module")
def docs(spark):
    """Return skewed rows: a third duplicate one document, a third are all null, and the rest occur twice each."""
    doc_id_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id div 6 END AS doc_id"
    ids_df = spark.range(N_ROWS, numPartitions=8).selectExpr(doc_id_expr)
    return ids_df.selectExpr(
        "doc_id", "'text of ' || doc_id AS text", "'source ' || doc_id % 2 AS source"
    )


def range_sizes(df):
    """Return the row count of each range partition in the DataFrame's input files."""
    ranges_df = df.sparkSession.read.schema("_range int").parquet(*df.inputFiles())
    return [size for _, size in ranges_df.dropna().groupBy("_range").count().collect()]


def test_tied_sort_keys_are_split_across_range_partitions(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        tied_df = spark.range(N_ROWS, numPartitions=8).selectExpr(
            "id div 5000 AS value"
        )
        numbered_df = with_running_totals(tied_df, ["value"], place=one_per_row())
    assert sorted(numbered_df.collect()) == [(i // 5000, i) for i in range(N_ROWS)]
    assert max(range_sizes(numbered_df)) <= N_ROWS / 4


def test_duplicates_are_numbered_consecutively_across_tasks(spark, docs):
    counts_df = docs.groupBy(row_key("text").alias("key")).agg(
        count("*").alias("n_rows")
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = join_decisions(docs, row_key("text"), counts_df)
    expected = Counter(
        (key.doc_id, repeat)
        for key, n_rows in counts_df.collect()
        for repeat in range(n_rows)
    )
    assert (
        Counter(map(tuple, joined_df.select("row.doc_id", "repeat").collect()))
        == expected
    )
    assert max(range_sizes(joined_df)) <= N_REPEATS / 2


def test_duplicates_get_unique_shard_slots(docs):
    rows = with_shards(docs, 4).collect()
    sizes = Counter(row.shard for row in rows)
    assert Counter(row[:3] for row in rows) == Counter(map(tuple, docs.collect()))
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }


def test_duplicates_are_mixed_and_resampled_as_planned(docs):
    weights = assign_cyclic_weights(docs)
    planned_df = plan_mix(docs, weights).groupBy("key.doc_id").agg(F.sum("copies"))
    assert Counter(row.doc_id for row in mix(docs, weights).collect()) == Counter(
        dict(planned_df.collect())
    )
    assert (
        resample(docs, docs.filter("doc_id = -1"), N_REPEATS // 2).count()
        == N_REPEATS // 2
    )


def test_split_exact_duplicates_keeps_one_representative_per_digest(spark):
    rows = [(1, b"x"), (1, b"x"), (2, b"x"), (3, b"y"), (3, b"y"), (4, b"z"), (1, b"w")]
    representatives, edges = split_exact_duplicates(
        spark.createDataFrame(rows, "doc_id bigint, digest binary")
    )
    assert sorted(representatives.collect()) == [
        (1, b"w"),
        (1, b"x"),
        (3, b"y"),
        (4, b"z"),
    ]
    assert edges.collect() == [(2, 1)]
