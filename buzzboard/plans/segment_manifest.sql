-- Per segment: rows, distinct ids, least and greatest strict record time, bad dates.
WITH t AS (
    SELECT segment, gkg_record_id,
           CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS ts
    FROM feed_records
)
SELECT segment, count(*) AS rows, count(DISTINCT gkg_record_id) AS distinct_ids,
       min(ts) AS min_date, max(ts) AS max_date, count(*) FILTER (WHERE ts IS NULL) AS bad_dates
FROM t GROUP BY segment
