-- One row per raw line (24+ tab fields) and distinct non-empty topic, with its sliced day.
WITH split AS (
    SELECT segment, line_no, string_split(line, chr(9)) AS f FROM feed_lines
), kept AS (
    SELECT segment, line_no,
           CASE WHEN regexp_full_match(left(f[2], 8), '[0-9]{8}')
                THEN CAST(try_strptime(left(f[2], 8), '%Y%m%d') AS DATE) END AS day,
           f[24] AS all_names
    FROM split WHERE len(f) >= 24
)
SELECT segment, line_no, day,
       unnest(list_distinct(list_filter(
           list_transform(string_split(nullif(all_names, ''), ';'), lambda p: split_part(p, ',', 1)),
           lambda t: t <> ''))) AS topic
FROM kept
