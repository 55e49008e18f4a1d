-- Mention count of every topic on every strict day.
WITH dated AS (
    SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, all_names
    FROM feed_records WHERE regexp_full_match(date, '[0-9]{14}')
), pieces AS (
    SELECT day, unnest(string_split(nullif(all_names, ''), ';')) AS piece FROM dated WHERE day IS NOT NULL
)
SELECT day AS date, split_part(piece, ',', 1) AS topic, count(*) AS count FROM pieces GROUP BY ALL
