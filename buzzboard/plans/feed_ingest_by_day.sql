-- Strictly dated records with the topic of every piece in written order.
SELECT gkg_record_id, segment, CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day,
       coalesce(list_transform(string_split(nullif(all_names, ''), ';'), lambda p: split_part(p, ',', 1)), []) AS topics
FROM feed_records
WHERE regexp_full_match(date, '[0-9]{14}') AND try_strptime(date, '%Y%m%d%H%M%S') IS NOT NULL
