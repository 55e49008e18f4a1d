-- Kept topics per day with their mentions on the previous calendar day and the change.
WITH dated AS (
    SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, all_names
    FROM feed_records WHERE regexp_full_match(date, '[0-9]{14}')
), pieces AS (
    SELECT day, unnest(string_split(nullif(all_names, ''), ';')) AS piece FROM dated WHERE day IS NOT NULL
), counts AS (
    SELECT day, split_part(piece, ',', 1) AS topic, count(*) AS cnt FROM pieces GROUP BY ALL
), kept AS (
    SELECT day, topic, cnt, rank() OVER (PARTITION BY day ORDER BY cnt DESC) AS rk
    FROM counts QUALIFY rk <= 10
)
SELECT k.day AS date, k.topic, k.cnt AS count, coalesce(p.cnt, 0) AS prev_count, k.cnt - coalesce(p.cnt, 0) AS change
FROM kept k LEFT JOIN counts p ON p.day = k.day - INTERVAL 1 DAY AND p.topic = k.topic
