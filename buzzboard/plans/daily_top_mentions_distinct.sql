-- Each strict day's 10 largest distinct mention counts, each with its smallest topic.
WITH dated AS (
    SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, all_names
    FROM feed_records
    WHERE regexp_full_match(date, '[0-9]{14}')
), pieces AS (
    SELECT day, unnest(string_split(nullif(all_names, ''), ';')) AS piece
    FROM dated WHERE day IS NOT NULL
), counts AS (
    SELECT day, split_part(piece, ',', 1) AS topic, count(*) AS cnt
    FROM pieces GROUP BY ALL
), per_count AS (
    SELECT day, cnt, min(topic) AS topic FROM counts GROUP BY day, cnt
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY cnt DESC) AS rk FROM per_count
)
SELECT day AS date,
       list(struct_pack(topic := topic, count := cnt) ORDER BY cnt DESC, topic) AS result
FROM ranked WHERE rk <= 10
GROUP BY day
