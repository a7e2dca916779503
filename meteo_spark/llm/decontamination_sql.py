"""DuckDB reference query defining the expected output of :mod:`meteo_spark.llm.decontamination`."""

from meteo_spark.llm.words_sql import ALPHANUMERIC_WORDS, word_ngrams

BENCHMARK_CONTAMINATION = f"""
WITH phrases AS (
    SELECT DISTINCT item_id, len(run) AS width, array_to_string(run, ' ') AS phrase
    FROM ({word_ngrams("benchmark", "item_id", ALPHANUMERIC_WORDS, 10)}) WHERE len(run) = least(n_words, 10)
), runs AS (
    SELECT doc_id, place, array_to_string(run[1:width], ' ') AS phrase
    FROM ({word_ngrams("documents", "doc_id", ALPHANUMERIC_WORDS, 10)}), (SELECT DISTINCT width FROM phrases)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place FROM runs JOIN phrases USING (phrase)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len({ALPHANUMERIC_WORDS}) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM documents LEFT JOIN found USING (doc_id)"""
