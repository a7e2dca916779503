"""An LSH forest that sorts MinHash signatures in several orders so that similar documents are neighbours.

See Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005). Each tree is a
sort order over a slice of the signature's labels (hash values), and its nodes are runs of entries with a common
prefix. All trees are range-partitioned and sorted together, so even a skewed key is spread over many tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    inline_outer,
    sort_array,
    struct,
    when,
)

from meteo_spark.llm.batches import to_chunk, to_list_array

_LABEL_BYTES = 2


@dataclass(frozen=True)
class LshForestConfig:
    """LSH forest parameters.

    A *bucket* holds the entries of a tree that share their first ``min_depth`` labels. Sets with similarity s share
    no bucket with probability ``(1 - s**min_depth) ** n_trees``: by default 2e-5 at 0.75 and 1e-7 at 0.8.
    Each entry descends, to at most ``max_depth``, until its node has no more than ``leaf_size`` entries.
    Its neighbours are the other entries in that leaf and the adjacent entries on either side within its bucket.
    A document is compared with its top ``n_partners`` neighbours by total common prefix length.
    """

    n_trees: int = 40
    min_depth: int = 5
    max_depth: int = 11
    leaf_size: int = 4
    n_partners: int = 3
    seed: int = 0

    @property
    def signature_length(self) -> int:
        """The number of labels per signature. Each tree has its own prefix; deeper labels overlap the next trees."""
        return (self.n_trees - 1) * self.min_depth + self.max_depth

    def keys(self, depth: int) -> Column:
        """Explode ``signature`` into one key per tree: the tree index followed by its first ``depth`` labels."""
        step = _LABEL_BYTES * self.min_depth
        width = _LABEL_BYTES * depth
        keys = (
            f"X'{tree:04x}' || substring(signature, {tree * step + 1}, {width})"
            for tree in range(self.n_trees)
        )
        return explode(expr(f"array({', '.join(keys)})"))

    def neighbours(self, entries: pa.RecordBatch) -> pa.RecordBatch:
        """Find the neighbours of each entry in a sorted batch, with their common prefix lengths.

        An entry is flagged ``crowded`` if its bucket may contain entries other than its neighbours, because
        the bucket is larger than a leaf or touches a batch boundary.
        """
        ids = entries["doc_id"].to_numpy()
        leaf_size = self.leaf_size
        labels = np.frombuffer(b"".join(to_chunk(entries["key"])), np.uint16).reshape(
            len(ids), -1
        )
        prefix_lengths = (
            np.logical_and.accumulate(labels[:-1] == labels[1:], axis=1).sum(axis=1) - 1
        )
        overflow_depth = sliding_window_view(
            np.pad(prefix_lengths, leaf_size), leaf_size
        ).min(axis=1)
        leaf_depth = np.maximum(
            sliding_window_view(overflow_depth, leaf_size + 1).max(axis=1) + 1,
            self.min_depth,
        )
        bucket_ids = np.r_[0, np.cumsum(prefix_lengths < self.min_depth)]
        is_crowded = (
            (leaf_depth > self.min_depth)
            | (bucket_ids == 0)
            | (bucket_ids == bucket_ids[-1])
        )

        pairs, depth = [], prefix_lengths
        for distance in range(1, leaf_size):
            left = np.flatnonzero(
                depth >= (self.min_depth if distance == 1 else leaf_depth[: len(depth)])
            )
            pairs += [
                (left, left + distance, depth[left]),
                (left + distance, left, depth[left]),
            ]
            depth = np.minimum(depth[:-1], prefix_lengths[distance:])
        entry_indices, neighbour_indices, depth = np.hstack(pairs)
        order = np.argsort(entry_indices)
        counts = np.bincount(entry_indices, minlength=len(ids))
        neighbours = pa.StructArray.from_arrays(
            [ids[neighbour_indices[order]], depth[order]], ["neighbour", "depth"]
        )
        result = pa.record_batch(
            {
                "doc_id": ids,
                "crowded": is_crowded,
                "neighbours": to_list_array(neighbours, counts),
            }
        )
        return result.filter(is_crowded | (counts > 0))

    def candidates(self, sketches: DataFrame) -> DataFrame:
        """Return ``doc_id``, candidate ``partners`` and a ``crowded`` flag from ``doc_id`` and ``signature`` rows.

        If two documents share a bucket, either one is in the other's ``partners`` or both are flagged ``crowded``.
        """

        def find_neighbours(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(self.neighbours, batches)

        entries = sketches.select(self.keys(self.max_depth).alias("key"), "doc_id")
        trees = entries.repartitionByRange("key", "doc_id").sortWithinPartitions(
            "key", "doc_id"
        )
        schema = "doc_id bigint, crowded boolean, neighbours array<struct<neighbour: bigint, depth: bigint>>"
        neighbours = (
            trees.mapInArrow(find_neighbours, schema)
            .repartition("doc_id")
            .select("*", inline_outer("neighbours"))
        )
        pairs = neighbours.groupBy("doc_id", "neighbour").agg(
            F.sum("depth").alias("depth"), F.max("crowded").alias("crowded")
        )
        scored_neighbours = collect_list(
            when(col("neighbour") != col("doc_id"), struct("depth", "neighbour"))
        )
        return pairs.groupBy("doc_id").agg(
            F.slice(
                sort_array(scored_neighbours, asc=False)["neighbour"],
                1,
                self.n_partners,
            ).alias("partners"),
            (F.max("crowded") | (count("neighbour") > self.n_partners)).alias(
                "crowded"
            ),
        )
