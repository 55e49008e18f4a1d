-- Every topic's first strict day, its mentions that day and its mentions overall.
WITH dated AS (
    SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, all_names
    FROM feed_records WHERE regexp_full_match(date, '[0-9]{14}')
), pieces AS (
    SELECT day, unnest(string_split(nullif(all_names, ''), ';')) AS piece FROM dated WHERE day IS NOT NULL
), counts AS (
    SELECT day, split_part(piece, ',', 1) AS topic, count(*) AS cnt FROM pieces GROUP BY ALL
)
SELECT topic, min(day) AS first_day, arg_min(cnt, day) AS first_count, CAST(sum(cnt) AS BIGINT) AS total_count
FROM counts GROUP BY topic
