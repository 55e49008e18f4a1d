-- Number of raw lines (24+ tab fields) naming each non-empty topic per sliced day.
WITH split AS (
    SELECT string_split(line, chr(9)) AS f FROM feed_lines
), dated AS (
    SELECT CASE WHEN regexp_full_match(left(f[2], 8), '[0-9]{8}')
                THEN CAST(try_strptime(left(f[2], 8), '%Y%m%d') AS DATE) END AS day,
           f[24] AS all_names
    FROM split WHERE len(f) >= 24
), topics AS (
    SELECT day,
           unnest(list_distinct(list_filter(
               list_transform(string_split(nullif(all_names, ''), ';'), lambda p: split_part(p, ',', 1)),
               lambda t: t <> ''))) AS topic
    FROM dated WHERE day IS NOT NULL
)
SELECT day AS date, topic, count(*) AS count FROM topics GROUP BY ALL
