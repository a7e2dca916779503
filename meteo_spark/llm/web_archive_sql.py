"""DuckDB reference query for the expected output of a :mod:`meteo_spark.llm.web_archive` round trip."""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS later
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest, if(later IS NULL, 'response', 'revisit') AS record_type,
       later AS refers_to
FROM payloads"""
