-- Each record's day under the strict 14-digit parse and under the 8-character slice.
SELECT gkg_record_id, segment, date,
       CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) END AS strict_day,
       CASE WHEN regexp_full_match(left(date, 8), '[0-9]{8}') THEN CAST(try_strptime(left(date, 8), '%Y%m%d') AS DATE) END AS sliced_day
FROM feed_records
