-- Per kept topic: its longest run of consecutive kept days, the earliest on a tie.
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
), islands AS (
    SELECT topic, day, day - CAST(row_number() OVER (PARTITION BY topic ORDER BY day) AS INTEGER) AS island FROM kept
), runs AS (
    SELECT topic, count(*) AS len, min(day) AS s, max(day) AS e FROM islands GROUP BY topic, island
)
SELECT topic, len AS streak_days, s AS streak_start, e AS streak_end
FROM runs QUALIFY row_number() OVER (PARTITION BY topic ORDER BY len DESC, s) = 1
