-- Every day from the first to the last mention-board day with its first ten topics.
WITH nothing AS (SELECT 1), dated AS (
    SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, all_names
    FROM feed_records WHERE regexp_full_match(date, '[0-9]{14}')
), pieces AS (
    SELECT day, unnest(string_split(nullif(all_names, ''), ';')) AS piece FROM dated WHERE day IS NOT NULL
), counts AS (
    SELECT day, split_part(piece, ',', 1) AS topic, count(*) AS cnt FROM pieces GROUP BY ALL
), computed AS (
    SELECT day AS date, list(struct_pack(topic := topic, count := cnt) ORDER BY cnt DESC, topic) AS result
    FROM (SELECT * FROM counts QUALIFY rank() OVER (PARTITION BY day ORDER BY cnt DESC) <= 10)
    GROUP BY day
), days AS (
    SELECT CAST(d AS DATE) AS date
    FROM (SELECT min(date) AS lo, max(date) AS hi FROM computed), range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) AS r(d)
)
SELECT d.date,
       coalesce(result[1].topic, '') AS slot_1,
       coalesce(result[2].topic, '') AS slot_2,
       coalesce(result[3].topic, '') AS slot_3,
       coalesce(result[4].topic, '') AS slot_4,
       coalesce(result[5].topic, '') AS slot_5,
       coalesce(result[6].topic, '') AS slot_6,
       coalesce(result[7].topic, '') AS slot_7,
       coalesce(result[8].topic, '') AS slot_8,
       coalesce(result[9].topic, '') AS slot_9,
       coalesce(result[10].topic, '') AS slot_10
FROM days d LEFT JOIN computed l ON d.date = l.date
