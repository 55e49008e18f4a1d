-- Mention leaderboard (ties kept) and record leaderboard (one topic per distinct count)
-- side by side per strict day and topic.
WITH dated AS (
    SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, all_names
    FROM feed_records
    WHERE regexp_full_match(date, '[0-9]{14}')
), named AS (
    SELECT day, list_transform(string_split(nullif(all_names, ''), ';'), lambda p: split_part(p, ',', 1)) AS topics
    FROM dated WHERE day IS NOT NULL
), mentions AS (
    SELECT day, topic, count(*) AS cnt FROM (SELECT day, unnest(topics) AS topic FROM named) GROUP BY ALL
), records AS (
    SELECT day, topic, count(*) AS cnt
    FROM (SELECT day, unnest(list_distinct(list_filter(topics, lambda t: t <> ''))) AS topic FROM named)
    GROUP BY ALL
), mention_side AS (
    SELECT day, topic, cnt FROM mentions
    QUALIFY rank() OVER (PARTITION BY day ORDER BY cnt DESC) <= 10
), record_side AS (
    SELECT day, cnt, min(topic) AS topic FROM records GROUP BY day, cnt
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY cnt DESC) <= 10
)
SELECT coalesce(m.day, r.day) AS date, coalesce(m.topic, r.topic) AS topic,
       m.cnt AS mention_count, r.cnt AS record_count
FROM mention_side m FULL OUTER JOIN record_side r ON m.day = r.day AND m.topic = r.topic
