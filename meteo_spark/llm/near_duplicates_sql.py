"""DuckDB SQL reference implementation of :mod:`meteo_spark.llm.near_duplicates`, using all-pairs comparison."""

from meteo_spark.llm.words_sql import LOWER_CASE_WORDS, word_ngrams

NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
    FROM ({word_ngrams("documents", "doc_id", LOWER_CASE_WORDS, 5)}) WHERE len(run) = least(n_words, 5)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n_shingles + y.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""
