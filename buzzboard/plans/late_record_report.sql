-- Per strict day: records, records whose segment falls on a later day, largest lag in minutes.
WITH t AS (
    SELECT try_strptime(date, '%Y%m%d%H%M%S') AS ts,
           CASE WHEN regexp_full_match(left(segment, 14), '[0-9]{14}')
                THEN try_strptime(left(segment, 14), '%Y%m%d%H%M%S') END AS seg_ts
    FROM feed_records WHERE regexp_full_match(date, '[0-9]{14}')
)
SELECT CAST(ts AS DATE) AS date, count(*) AS records,
       count(*) FILTER (WHERE CAST(seg_ts AS DATE) > CAST(ts AS DATE)) AS late_records,
       CAST(max(floor((epoch(seg_ts) - epoch(ts)) / 60)) AS BIGINT) AS max_lag_minutes
FROM t WHERE ts IS NOT NULL GROUP BY CAST(ts AS DATE)
