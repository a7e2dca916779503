"""Helpers for running NumPy code in Spark tasks on chunks of bounded size.

A *chunk* is a list of UTF-8 encoded texts, with nulls treated as empty. It exceeds its byte limit by at
most one text, so worker memory depends on the longest text rather than the partition size.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEGABYTE = 1 << 20

Chunk = list[bytes]


def to_chunk(texts: pa.Array) -> Chunk:
    """Convert an Arrow binary array to a list of bytes, replacing nulls with empty bytes."""
    return texts.fill_null(b"").to_numpy(zero_copy_only=False).tolist()


def to_list_array(values: ArrayLike, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def _iter_chunks(
    columns: Iterable[pa.Array], chunk_bytes: int
) -> Iterator[list[Chunk]]:
    row_bytes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in columns
    )
    boundaries = (
        np.flatnonzero(np.diff((np.cumsum(row_bytes) - row_bytes) // chunk_bytes)) + 1
    )
    for start, end in pairwise([0, *boundaries, len(row_bytes)]):
        yield [to_chunk(column[start:end]) for column in columns]


def make_text_udf(
    chunk_fn: Callable[..., Mapping[str, ArrayLike]],
    schema: str,
    chunk_bytes: int = MEGABYTE,
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps one or more text columns to a struct with the given ``schema``.

    ``chunk_fn`` takes one chunk per column and returns arrays keyed by field name, with one value per row.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            pa.record_batch(chunk_fn(*chunks), arrow_schema)
            for chunks in _iter_chunks(columns, chunk_bytes)
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    udf = arrow_udf(process_chunks, spark_schema)
    return lambda *column_names: udf(
        *(col(name).cast("binary") for name in column_names)
    )


def sum_by_key(
    docs: DataFrame,
    key_value_fn: Callable[[Chunk, str | None], tuple[np.ndarray, np.ndarray]],
    group_col: str | None = None,
    total_type: str = "bigint",
) -> DataFrame:
    """Sum values extracted from the texts by group and key, returning ``group``, ``key`` and ``total``.

    ``key_value_fn`` takes a chunk of texts from one group and their ``group_col`` value, and returns keys and
    values. Tasks pre-aggregate before the shuffle to avoid skew from frequent keys or large groups.
    """
    schema = StructType.fromDDL(f"group string, key bigint, total {total_type}")
    arrow_schema = to_arrow_schema(schema)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["group"].dictionary_encode(null_encoding="encode")
            for index, name in enumerate(groups.dictionary):
                texts = batch["text"].filter(pc.equal(groups.indices, index))
                keys, values = zip(
                    *(
                        key_value_fn(chunk, name.as_py())
                        for (chunk,) in _iter_chunks([texts], 2 * MEGABYTE)
                    )
                )
                pairs = pa.table(
                    {
                        "key": np.concatenate(keys).astype(np.int64),
                        "amount": np.concatenate(values),
                    }
                )
                partial_sums = pairs.group_by("key", use_threads=False).aggregate(
                    [("amount", "sum")]
                )
                columns = [
                    pa.repeat(name, len(partial_sums)),
                    partial_sums["key"],
                    partial_sums["amount_sum"],
                ]
                yield from pa.table(columns, schema=arrow_schema).to_batches(100_000)

    group_expr = col(group_col) if group_col else lit(None)
    texts_df = docs.select(
        group_expr.cast("string").alias("group"), col("text").cast("binary")
    )
    return (
        texts_df.mapInArrow(aggregate_batches, schema)
        .groupBy("group", "key")
        .agg(F.sum("total").alias("total"))
    )


def count_keys(
    docs: DataFrame, key_fn: Callable[[Chunk], np.ndarray], group_col: str | None = None
) -> DataFrame:
    """Count the occurrences of each key using :func:`sum_by_key`."""
    return sum_by_key(
        docs, lambda texts, _: np.unique(key_fn(texts), return_counts=True), group_col
    )


def collect_totals(totals_df: DataFrame, n_keys: int) -> np.ndarray:
    """Collect one group's totals into a dense vector indexed by key, for keys in ``[0, n_keys)``."""
    table = totals_df.select("key", "total").toArrow()
    vector = np.zeros(n_keys)
    vector[table["key"].to_numpy()] = table["total"].to_numpy()
    return vector


def map_partitions(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator, for tasks that read or write files."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        buffer, buffer_size = [], 0
        for row in transform(
            row
            for batch_slice in slices
            for row in zip(*batch_slice.to_pydict().values())
        ):
            buffer.append(row)
            buffer_size += sum(
                len(value) if isinstance(value, bytes | str) else 8 for value in row
            )
            if buffer_size >= 4 * MEGABYTE:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(transform_batches, spark_schema)
