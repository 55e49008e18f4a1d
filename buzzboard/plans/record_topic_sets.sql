-- Per record: number of pieces and distinct non-empty topics in order of first appearance.
WITH t AS (
    SELECT gkg_record_id, segment,
           string_split(nullif(all_names, ''), ';') AS ps
    FROM feed_records
)
SELECT gkg_record_id, segment, CAST(coalesce(len(ps), 0) AS BIGINT) AS pieces,
       coalesce(list_filter(
           list_transform(ps, lambda p: split_part(p, ',', 1)),
           lambda x, i: x <> '' AND list_position(list_transform(ps, lambda p: split_part(p, ',', 1)), x) = i
       ), []) AS topics
FROM t
