-- Per topic ever kept on a daily mention board: days kept, best rank, peak count, span.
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
SELECT topic, count(*) AS days, CAST(min(rk) AS BIGINT) AS best_rank, max(cnt) AS peak_count,
       min(day) AS first_day, max(day) AS last_day
FROM kept GROUP BY topic
