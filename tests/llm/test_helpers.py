"""Test word tokenization, n-gram hashing and running totals against Python reference implementations."""

from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, when

from meteo_spark.llm.rows import one_per_row, with_running_totals
from meteo_spark.llm.words import LOWER_CASE, Words, hash_ngram_windows
from meteo_spark.session import temporary_settings
from tests.llm.corpus import split_lowercase_words


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aAb é\x00\n", max_size=40) | st.text("ab", min_size=7, max_size=30),
        min_size=1,
    )
)
def test_hashes_are_equal_iff_ngrams_are_equal(texts):
    words = Words([text.encode() for text in texts], LOWER_CASE)
    tokenized = [split_lowercase_words(text) for text in texts]
    ngrams = [
        tuple(tokens[i : i + 3])
        for tokens in tokenized
        if tokens
        for i in range(max(len(tokens) - 2, 1))
    ]
    hashes = hash_ngram_windows(words.hashes(), words.counts, 3)[2]
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_running_totals_handle_skewed_group_across_range_partitions(spark):
    df = spark.range(600).withColumn("group", when(col("id") % 3 > 0, col("id") % 20))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = with_running_totals(
            df, [desc("id")], ["group"], before=col("id"), place=one_per_row()
        ).collect()
    assert len(result) == 600
    for group in {row.group for row in result}:
        group_rows = sorted(
            (row for row in result if row.group == group), key=lambda row: -row.id
        )
        assert [row.before for row in group_rows] == list(
            accumulate((row.id for row in group_rows[:-1]), initial=0)
        )
        assert [row.place for row in group_rows] == list(range(len(group_rows)))
