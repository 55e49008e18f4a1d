-- Mention leaderboards (rank <= 10, ties kept) per Monday-to-Sunday week.
WITH dated AS (
    SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, all_names
    FROM feed_records
    WHERE regexp_full_match(date, '[0-9]{14}')
), pieces AS (
    SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, unnest(string_split(nullif(all_names, ''), ';')) AS piece
    FROM dated WHERE day IS NOT NULL
), counts AS (
    SELECT week_start, split_part(piece, ',', 1) AS topic, count(*) AS cnt
    FROM pieces GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY cnt DESC) AS rk FROM counts
)
SELECT week_start,
       list(struct_pack(topic := topic, count := cnt) ORDER BY cnt DESC, topic) AS result
FROM ranked WHERE rk <= 10
GROUP BY week_start
