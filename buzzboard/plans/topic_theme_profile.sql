-- Themes that are more common among a leaderboard topic's records than on the whole day; ten per topic, ties kept.
WITH dated AS (
    SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, row_number() OVER () AS record, *,
           list_transform(string_split(nullif(all_names, ''), ';'), lambda p: split_part(p, ',', 1)) AS topics
    FROM feed_records WHERE regexp_full_match(date, '[0-9]{14}') AND try_strptime(date, '%Y%m%d%H%M%S') IS NOT NULL
), counts AS (
    SELECT day, topic, count(*) AS cnt FROM dated, unnest(topics) AS t(topic) GROUP BY ALL
), board AS (
    SELECT day, topic FROM counts QUALIFY rank() OVER (PARTITION BY day ORDER BY cnt DESC) <= 10
), naming AS (
    SELECT DISTINCT day, topic, record
    FROM (SELECT day, record, unnest(topics) AS topic FROM dated) SEMI JOIN board USING (day, topic)
), tagged AS (
    SELECT DISTINCT day, record, theme FROM dated, unnest(string_split(themes, ';')) AS t(theme) WHERE theme <> ''
), day_themes AS (
    SELECT day, theme, count(*) AS day_records FROM tagged GROUP BY ALL
), days AS (
    SELECT day, count(*) AS day_total FROM dated GROUP BY ALL
), totals AS (
    SELECT day, topic, count(*) AS total FROM naming GROUP BY ALL
), topic_themes AS (
    SELECT n.day, topic, theme, count(*) AS records
    FROM naming n JOIN tagged t ON n.day = t.day AND n.record = t.record GROUP BY ALL
), ahead AS (
    SELECT day, topic, theme, records, records / total AS share, day_records / day_total AS day_share,
           records * day_total - day_records * total AS lead
    FROM topic_themes JOIN totals USING (day, topic) JOIN day_themes USING (day, theme) JOIN days USING (day)
    WHERE lead > 0
)
SELECT day AS date, topic, theme, records, share, day_share, rank() OVER (PARTITION BY day, topic ORDER BY lead DESC) AS rank
FROM ahead QUALIFY rank <= 10
