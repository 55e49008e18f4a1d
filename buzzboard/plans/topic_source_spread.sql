-- Topics kept on each strict day's mention board with their mentions and the number of
-- distinct sites whose records named them that day.
WITH dated AS (
    SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, source_common_name, all_names
    FROM feed_records WHERE regexp_full_match(date, '[0-9]{14}')
), valid AS (SELECT * FROM dated WHERE day IS NOT NULL),
pieces AS (
    SELECT day, source_common_name, split_part(unnest(string_split(nullif(all_names, ''), ';')), ',', 1) AS topic
    FROM valid
), counts AS (
    SELECT day, topic, count(*) AS cnt FROM pieces GROUP BY day, topic
), kept AS (
    SELECT * FROM counts QUALIFY rank() OVER (PARTITION BY day ORDER BY cnt DESC) <= 10
), spread AS (
    SELECT day, topic, count(DISTINCT source_common_name) AS sites
    FROM pieces WHERE topic <> '' AND source_common_name IS NOT NULL GROUP BY day, topic
)
SELECT k.day AS date, k.topic, k.cnt AS count, coalesce(s.sites, 0) AS sites
FROM kept k LEFT JOIN spread s ON k.day = s.day AND k.topic = s.topic
