-- Each strict day's sites with rank <= 10 by number of records, ties kept.
WITH dated AS (
    SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, source_common_name AS topic
    FROM feed_records WHERE regexp_full_match(date, '[0-9]{14}') AND source_common_name IS NOT NULL
), counts AS (
    SELECT day, topic, count(*) AS cnt FROM dated WHERE day IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY day ORDER BY cnt DESC) AS rk FROM counts
)
SELECT day AS date,
       list(struct_pack(topic := topic, count := cnt) ORDER BY cnt DESC, topic) AS result
FROM ranked WHERE rk <= 10
GROUP BY day
