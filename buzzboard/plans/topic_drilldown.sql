-- Mentions, records and rank of every topic in the whole feed, per feed, per month and per day.
WITH dated AS (
    SELECT CASE WHEN contains(segment, '.translation.') THEN 'translation' ELSE 'native' END AS feed,
           CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) END AS date,
           list_transform(string_split(nullif(all_names, ''), ';'), lambda p: split_part(p, ',', 1)) AS topics
    FROM feed_records
), named AS (
    SELECT feed, strftime(date, '%Y-%m') AS month, date, topic, 1 AS mention, 0 AS record
    FROM dated, unnest(topics) AS t(topic)
    UNION ALL
    SELECT feed, strftime(date, '%Y-%m'), date, topic, 0, 1
    FROM dated, unnest(list_distinct(topics)) AS t(topic)
), levels AS (
    SELECT 'all' AS level, NULL AS feed, NULL AS month, NULL AS date, topic, mention, record FROM named
    UNION ALL SELECT 'feed', feed, NULL, NULL, topic, mention, record FROM named
    UNION ALL SELECT 'month', feed, month, NULL, topic, mention, record FROM named
    UNION ALL SELECT 'day', feed, month, date, topic, mention, record FROM named
), counts AS (
    SELECT level, feed, month, date, topic, sum(mention) AS mentions, sum(record) AS records
    FROM levels GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY level, feed, month, date ORDER BY mentions DESC) AS rank
FROM counts
