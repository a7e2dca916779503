"""Detect benchmark contamination in training documents, using one FM-index per corpus shard.

Words are sequences of letters, digits and non-ASCII characters, with A to Z lowercased. A *phrase* is an
n-gram of ``width`` words from a benchmark item; a shorter item with at least one word is a single phrase.
Each task indexes its documents shard by shard, searches for all phrases, locates the matches and merges the
matched words into spans. The corpus isn't shuffled, so a passage shared by many documents causes no skew.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    col,
    concat,
    expr,
    get,
    greatest,
    length,
    lit,
    sha2,
    struct,
    when,
    zip_with,
)

from meteo_spark.llm.batches import MEGABYTE, Chunk, to_list_array, make_text_udf
from meteo_spark.llm.fm_index import FmIndex
from meteo_spark.llm.rows import row_key
from meteo_spark.llm.tables import read_table
from meteo_spark.llm.words import (
    ALPHANUMERIC,
    Words,
    covered,
    parent_indices,
    concat_ranges,
    ngram_windows,
)
from meteo_spark.storage import materialize

_SPAN_TYPE = "struct<first_word: bigint, end_word: bigint, start: int, stop: int>"
_MATCHES_SCHEMA = f"n_words bigint, spans array<{_SPAN_TYPE}>, items array<string>"

# Symbol 1 terminates each document so that phrases can't match across documents; word symbols start at 2.
_SEPARATOR, _FIRST_WORD = 1, 2


class _PhraseMatcher:
    """Matches the phrases of a block of benchmark items against one shard at a time."""

    def __init__(self, items: Sequence[Row], width: int):
        words = Words([text for _, text in items], ALPHANUMERIC)
        self._item_ids = np.array([item_id for item_id, _ in items], object)
        self._words, self._vocabulary = pd.factorize(words.hashes())
        self._items, self._starts = ngram_windows(words.counts, width)
        self._lengths = np.minimum(words.counts, width)[self._items]

    def find_in(self, texts: Chunk) -> dict:
        words = Words(texts, ALPHANUMERIC)
        word_to_text = parent_indices(words.counts)
        text_ends = np.cumsum(words.counts)
        codes, vocabulary = pd.factorize(words.hashes())
        index = FmIndex(np.insert(codes + _FIRST_WORD, text_ends, _SEPARATOR))

        # Identical phrases from different items map to the same index rows, so locate them only once.
        matches = self._search(index, vocabulary)
        distinct = matches.drop_duplicates("phrase")
        n_rows = distinct["n_rows"].to_numpy()
        positions = index.locate(concat_ranges(distinct["row"].to_numpy(), n_rows))
        starts = positions - np.searchsorted(
            text_ends + np.arange(len(texts)), positions
        )
        is_hit = covered(
            starts, np.repeat(distinct["length"].to_numpy(), n_rows), len(codes)
        )

        hits = pd.DataFrame(
            {
                "text": word_to_text[starts],
                "phrase": np.repeat(distinct["phrase"].to_numpy(), n_rows),
            }
        )
        pairs = hits.drop_duplicates().merge(
            matches[["phrase", "item"]].drop_duplicates()
        )
        pairs = pairs.drop_duplicates(["text", "item"]).sort_values("text")
        item_ids = pa.array(self._item_ids[pairs["item"]], pa.string())
        return {
            "n_words": words.counts,
            "spans": _find_matched_spans(words, word_to_text, is_hit),
            "items": to_list_array(
                item_ids, np.bincount(pairs["text"], minlength=len(texts))
            ),
        }

    def _search(self, index: FmIndex, vocabulary: np.ndarray) -> pd.DataFrame:
        codes = pd.Index(vocabulary).get_indexer(self._vocabulary)[self._words]
        oov_cumsum = np.r_[0, np.cumsum(codes < 0)]
        in_vocab_phrases = np.flatnonzero(
            oov_cumsum[self._starts + self._lengths] == oov_cumsum[self._starts]
        )
        lengths = self._lengths[in_vocab_phrases]
        rows, n_rows = index.search(
            codes + _FIRST_WORD, self._starts[in_vocab_phrases], lengths
        )
        columns = {
            "phrase": lengths * index.n_rows + rows,
            "row": rows,
            "n_rows": n_rows,
            "length": lengths,
        }
        return pd.DataFrame({**columns, "item": self._items[in_vocab_phrases]})[
            n_rows > 0
        ]


def _find_matched_spans(
    words: Words, word_to_text: np.ndarray, is_hit: np.ndarray
) -> pa.Array:
    """Return each text's maximal spans of matched words, as word offsets and code point offsets."""
    continues = is_hit[:-1] & is_hit[1:] & (word_to_text[:-1] == word_to_text[1:])
    first_idx = np.flatnonzero(is_hit & ~np.r_[False, continues])
    last_idx = np.flatnonzero(is_hit & ~np.r_[continues, False])
    text_idx = word_to_text[first_idx]
    word_offsets = (np.cumsum(words.counts) - words.counts)[text_idx]
    offsets = np.stack(
        [
            words.text_starts[text_idx],
            words.starts[first_idx],
            words.starts[last_idx] + words.lengths[last_idx],
        ]
    )
    text_starts, starts, stops = offsets - np.searchsorted(
        np.flatnonzero(words.data >> 6 == 2), offsets
    )
    fields = [
        first_idx - word_offsets,
        last_idx + 1 - word_offsets,
        starts - text_starts,
        stops - text_starts,
    ]
    spans = pa.StructArray.from_arrays(
        fields, ["first_word", "end_word", "start", "stop"]
    )
    return to_list_array(spans, np.bincount(text_idx, minlength=len(words.counts)))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("binary")
    ).where(length("text") > 0)
    block, size = [], 0
    for item in items.toLocalIterator():
        if block and size + len(item.text) > block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text)
    yield block


def _merge_span(merged: Column, span: Column) -> Column:
    last_span = get(merged, F.size(merged) - 1)
    extended_span = last_span.withField(
        "end_word", greatest(last_span.end_word, span.end_word)
    )
    extended_span = extended_span.withField("stop", greatest(last_span.stop, span.stop))
    updated_spans = concat(F.slice(merged, 1, F.size(merged) - 1), array(extended_span))
    return when(last_span.end_word >= span.first_word, updated_spans).otherwise(
        concat(merged, array(span))
    )


def _merge_previous_matches(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    previous_hits = previous_df.select("key", "found.spans", "found.items")
    previous_hits = (
        materialize(previous_hits).where(F.size("spans") > 0).dropDuplicates(["key"])
    )
    spans = aggregate(
        array_sort(concat("spans", "found.spans")),
        array().cast(f"array<{_SPAN_TYPE}>"),
        _merge_span,
    )
    merged = (
        col("found")
        .withField("spans", spans)
        .withField("items", concat("items", "found.items"))
    )
    matches = when(col("spans").isNull(), col("found")).otherwise(merged)
    return current_df.join(previous_hits, "key", "left").select(
        "key", "row", matches.alias("found")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    shard_bytes: int = 2 * MEGABYTE,
    block_bytes: int = 16 * MEGABYTE,
) -> DataFrame:
    """Return each document as the struct ``row``, with ``n_words``, ``n_hit``, ``spans`` and ``items``.

    A span has word offsets ``first_word`` and ``end_word`` and code point offsets ``start`` and ``stop``; both
    ranges are zero-based and end-exclusive. ``items`` holds the matched item ids as sorted distinct strings. An
    item with a null id still matches words but isn't listed, and an item with no words matches nothing.

    Each task receives at most ``block_bytes`` of benchmark text, or a single item. A larger benchmark takes one
    pass over the corpus per block, with the same result. A shard needs about 30 times ``shard_bytes`` of memory.
    """
    result = None
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        matches = make_text_udf(
            _PhraseMatcher(items, width).find_in, _MATCHES_SCHEMA, shard_bytes
        )("text")
        block_result = docs.select(
            row_key("text").alias("key"),
            struct("*").alias("row"),
            matches.alias("found"),
        )
        result = (
            block_result
            if result is None
            else _merge_previous_matches(block_result, result)
        )
    n_hit = expr(
        "aggregate(found.spans, 0L, (words, span) -> words + span.end_word - span.first_word)"
    )
    items = array_sort(array_distinct(array_compact("found.items")))
    return result.select(
        "row",
        "found.n_words",
        n_hit.alias("n_hit"),
        "found.spans",
        items.alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Drop the documents that contain any benchmark phrase."""
    return (
        find_contamination(docs, benchmark, width)
        .where(F.size("spans") == 0)
        .select("row.*")
    )


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Remove the matched spans from each document's ``text``, and update ``n_chars`` if that column exists.

    The words on either side of a removed span become adjacent and may happen to form another benchmark phrase.
    """
    starts = concat(array(lit(0)), "spans.stop")
    stops = concat("spans.start", array(length("row.text")))
    text = array_join(
        zip_with(
            starts,
            stops,
            lambda start, stop: col("row.text").substr(start + 1, stop - start),
        ),
        "",
    )
    cleaned_row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        cleaned_row = cleaned_row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = when(F.size("spans") > 0, cleaned_row).otherwise(col("row"))
    return (
        find_contamination(docs, benchmark, width)
        .select(row.alias("row"))
        .select("row.*")
    )


def run_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
