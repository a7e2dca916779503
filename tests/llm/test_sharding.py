"""Test that shards are contiguous, colocate identical texts, and match the minimax size from dynamic programming."""

import re
import zlib
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from meteo_spark.llm.sharding import (
    plan_shards,
    run_minimax_shards,
    with_shards,
    write_shards,
)
from tests.llm.corpus import collect_by_id, doc, stored, table


def min_shard_capacity(sizes, n_shards):
    prefix_sums = np.r_[0, np.cumsum(sizes)]
    min_capacities = prefix_sums
    for _ in range(n_shards - 1):
        min_capacities = np.maximum(
            min_capacities, prefix_sums[:, None] - prefix_sums
        ).min(axis=1)
    return min_capacities[-1]


def assert_minimax(rows, texts, n_shards):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    shards = [
        list(shard_rows) for _, shard_rows in groupby(rows, lambda row: row.shard)
    ]
    groups = [
        list(group)
        for shard in shards
        for _, group in groupby(shard, lambda row: texts[row.doc_id] or "")
    ]
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert len(groups) == len({text or "" for text in texts.values()})
    assert [group[0].doc_id for group in groups] == sorted(
        min(row.doc_id for row in group) for group in groups
    )
    assert [shard[0].shard for shard in shards] == list(
        range(min(n_shards, len(groups)))
    )
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    shard_sizes, group_sizes = (
        [sum(row.size for row in part) for part in parts] for parts in (shards, groups)
    )
    assert max(shard_sizes, default=0) == min_shard_capacity(group_sizes, n_shards)
    return shard_sizes


@pytest.mark.parametrize("tables", ["sample_dir", "corpus_dir", "no_corpus_dir"])
def test_minimax_sharding_with_forty_shards(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_by_id(run_minimax_shards(spark, data_dir))
    texts = {key: row["text"] for key, row in stored(data_dir, "documents").items()}
    assert_minimax(rows.values(), texts, 40)
    for key, row in rows.items():
        content = (texts[key] or "").encode()
        assert (*row[1:4], row.grown_shard) == (
            len(content) + 16,
            zlib.crc32(content),
            "bytes",
            None,
        )


@pytest.mark.parametrize(
    ("n_texts", "n_copies", "n_shards"),
    [(900, 0, 7), (600, 300, 12), (3, 2, 5), (9, 0, 1)],
)
def test_plan_shards_with_small_page_size(spark, n_texts, n_copies, n_shards):
    rng = Random(n_texts)
    texts = dict(
        enumerate(
            [str(n) * rng.randint(1, 40) for n in range(n_texts)]
            + ["copy" * 15] * n_copies
        )
    )
    plan = plan_shards(
        table(spark, "documents", [doc(*item) for item in texts.items()]),
        n_shards,
        page_bytes=200,
    )
    shard_sizes = assert_minimax(
        plan.select("key.doc_id", "*").collect(), texts, n_shards
    )
    assert not re.search(
        "Python|Pandas|Arrow|RDD", plan._jdf.queryExecution().executedPlan().toString()
    )
    if n_texts > 100:
        assert min(shard_sizes) > 0.9 * np.median(shard_sizes)


def test_edge_case_rows_are_written_in_slot_order(unruly_docs, tmp_path):
    write_shards(with_shards(unruly_docs, 4), str(tmp_path / "shards"))
    shards = [
        pq.read_table(tmp_path / f"shards/shard={shard}", partitioning=None)
        for shard in range(4)
    ]
    assert all(shard["slot"].to_pylist() == list(range(len(shard))) for shard in shards)
    written = Counter(
        tuple(row.values())
        for shard in shards
        for row in shard.drop("slot").to_pylist()
    )
    assert written == Counter(map(tuple, unruly_docs.drop("shard", "slot").collect()))
