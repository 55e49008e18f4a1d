-- Record ids held by 2+ rows: rows and distinct full-row versions (NULL equals NULL).
WITH versions AS (
    SELECT *, count(*) AS n FROM feed_records GROUP BY ALL
)
SELECT gkg_record_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM versions GROUP BY gkg_record_id HAVING sum(n) >= 2
