-- One row per piece of every record, with its strict day and 1-based position.
WITH pieces AS (
    SELECT gkg_record_id, segment,
           CASE WHEN regexp_full_match(date, '[0-9]{14}')
                THEN CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) END AS day,
           string_split(nullif(all_names, ''), ';') AS ps
    FROM feed_records
)
SELECT gkg_record_id, segment, day, CAST(i AS INTEGER) AS position, split_part(ps[i], ',', 1) AS topic
FROM pieces, range(1, coalesce(len(ps), 0) + 1) AS r(i)
