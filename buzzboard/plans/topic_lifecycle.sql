-- Per topic: its peak day, the days in a row from there with more than half the peak's mentions, and what came later.
WITH RECURSIVE dated AS (
    SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, all_names
    FROM feed_records WHERE regexp_full_match(date, '[0-9]{14}')
), pieces AS (
    SELECT day, unnest(string_split(nullif(all_names, ''), ';')) AS piece FROM dated WHERE day IS NOT NULL
), counts AS (
    SELECT day, split_part(piece, ',', 1) AS topic, count(*) AS cnt FROM pieces GROUP BY ALL
), peaks AS (
    SELECT topic, day AS peak_date, cnt AS peak_mentions
    FROM counts QUALIFY row_number() OVER (PARTITION BY topic ORDER BY cnt DESC, day) = 1
), running AS (
    SELECT topic, peak_date AS day, peak_mentions FROM peaks
    UNION ALL
    SELECT c.topic, c.day, r.peak_mentions FROM running r JOIN counts c
        ON c.topic = r.topic AND c.day = r.day + 1 AND 2 * c.cnt > r.peak_mentions
), lasted AS (
    SELECT topic, count(*) AS days FROM running GROUP BY topic
)
SELECT p.topic, p.peak_date, p.peak_mentions, any_value(l.days) AS lasted_days,
       CAST(sum(c.cnt) AS BIGINT) AS mentions,
       coalesce(sum(c.cnt) FILTER (c.day > p.peak_date), 0) / sum(c.cnt) AS later_share, max(c.day) AS last_date
FROM peaks p JOIN lasted l USING (topic) JOIN counts c USING (topic)
GROUP BY p.topic, p.peak_date, p.peak_mentions
