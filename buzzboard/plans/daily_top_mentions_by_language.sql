-- Mention leaderboards (rank <= 10, ties kept) per source language and strict day; the
-- language is the srclc code of translation_info, or 'native' when there is none.
WITH dated AS (
    SELECT CASE WHEN coalesce(regexp_extract(translation_info, 'srclc:([^;]*)', 1), '') <> ''
                THEN regexp_extract(translation_info, 'srclc:([^;]*)', 1) ELSE 'native' END AS language,
           CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, all_names
    FROM feed_records WHERE regexp_full_match(date, '[0-9]{14}')
), pieces AS (
    SELECT language, day, unnest(string_split(nullif(all_names, ''), ';')) AS piece FROM dated WHERE day IS NOT NULL
), counts AS (
    SELECT language, day, split_part(piece, ',', 1) AS topic, count(*) AS cnt FROM pieces GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY language, day ORDER BY cnt DESC) AS rk FROM counts
)
SELECT language, day AS date,
       list(struct_pack(topic := topic, count := cnt) ORDER BY cnt DESC, topic) AS result
FROM ranked WHERE rk <= 10
GROUP BY language, day
