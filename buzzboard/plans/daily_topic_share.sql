-- Kept topics (rank <= 10, ties kept) per strict day with their share of the day's pieces.
WITH dated AS (
    SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, all_names
    FROM feed_records WHERE regexp_full_match(date, '[0-9]{14}')
), pieces AS (
    SELECT day, unnest(string_split(nullif(all_names, ''), ';')) AS piece FROM dated WHERE day IS NOT NULL
), day_pieces AS (
    SELECT day, count(*) AS n FROM pieces GROUP BY day
), counts AS (
    SELECT day, split_part(piece, ',', 1) AS topic, count(*) AS cnt FROM pieces GROUP BY ALL
), kept AS (
    SELECT * FROM counts QUALIFY rank() OVER (PARTITION BY day ORDER BY cnt DESC) <= 10
)
SELECT k.day AS date, topic, cnt AS count, n AS day_pieces, cnt / n AS share
FROM kept k JOIN day_pieces p ON k.day = p.day
