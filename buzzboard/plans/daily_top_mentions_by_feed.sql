-- Mention leaderboards (rank <= 10, ties kept) per feed (native or translated) and day.
WITH dated AS (
    SELECT CASE WHEN segment LIKE '%.translation.%' THEN 'translation' ELSE 'native' END AS feed,
           CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, all_names
    FROM feed_records
    WHERE regexp_full_match(date, '[0-9]{14}')
), pieces AS (
    SELECT feed, day, unnest(string_split(nullif(all_names, ''), ';')) AS piece
    FROM dated WHERE day IS NOT NULL
), counts AS (
    SELECT feed, day, split_part(piece, ',', 1) AS topic, count(*) AS cnt
    FROM pieces GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY feed, day ORDER BY cnt DESC) AS rk FROM counts
)
SELECT feed, day AS date,
       list(struct_pack(topic := topic, count := cnt) ORDER BY cnt DESC, topic) AS result
FROM ranked WHERE rk <= 10
GROUP BY feed, day
