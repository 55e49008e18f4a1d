-- Each site's runs of records at most sixty minutes apart, with the silence before each.
WITH dated AS (
    SELECT source_common_name AS site, try_strptime(date, '%Y%m%d%H%M%S') AS time, document_identifier
    FROM feed_records WHERE regexp_full_match(date, '[0-9]{14}')
), marked AS (
    SELECT *, coalesce(time - lag(time) OVER w > INTERVAL 60 MINUTE, true) AS starts
    FROM dated WHERE site IS NOT NULL AND time IS NOT NULL
    WINDOW w AS (PARTITION BY site ORDER BY time)
), numbered AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY site ORDER BY time RANGE UNBOUNDED PRECEDING) AS session FROM marked
), sessions AS (
    SELECT site, min(time) AS session_start, max(time) AS session_end, count(*) AS records,
           count(DISTINCT document_identifier) AS articles
    FROM numbered GROUP BY site, session
)
SELECT *, (epoch(session_start) - lag(epoch(session_end)) OVER (PARTITION BY site ORDER BY session_start))::BIGINT // 60 AS silent_minutes
FROM sessions
