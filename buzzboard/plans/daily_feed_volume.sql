-- Per strict day: records, records naming a non-empty topic, pieces, distinct non-empty topics.
WITH dated AS (
    SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day,
           list_transform(string_split(nullif(all_names, ''), ';'), lambda p: split_part(p, ',', 1)) AS topics
    FROM feed_records WHERE regexp_full_match(date, '[0-9]{14}')
), valid AS (SELECT * FROM dated WHERE day IS NOT NULL),
volume AS (
    SELECT day, count(*) AS records,
           count(*) FILTER (WHERE len(list_filter(coalesce(topics, []), lambda t: t <> '')) > 0) AS named_records,
           CAST(sum(coalesce(len(topics), 0)) AS BIGINT) AS pieces
    FROM valid GROUP BY day
), distinct_topics AS (
    SELECT day, count(DISTINCT topic) AS n
    FROM (SELECT day, unnest(topics) AS topic FROM valid) WHERE topic <> '' GROUP BY day
)
SELECT v.day AS date, records, named_records, pieces, coalesce(n, 0) AS distinct_topics
FROM volume v LEFT JOIN distinct_topics d ON v.day = d.day
