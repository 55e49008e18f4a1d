-- Every daily mention count with its 1-based place in the order count desc, date, topic.
WITH dated AS (
    SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, all_names
    FROM feed_records WHERE regexp_full_match(date, '[0-9]{14}')
), pieces AS (
    SELECT day, unnest(string_split(nullif(all_names, ''), ';')) AS piece FROM dated WHERE day IS NOT NULL
), counts AS (
    SELECT day, split_part(piece, ',', 1) AS topic, count(*) AS cnt FROM pieces GROUP BY ALL
)
SELECT day AS date, topic, cnt AS count,
       CAST(row_number() OVER (ORDER BY cnt DESC, day, topic) AS BIGINT) AS position
FROM counts
