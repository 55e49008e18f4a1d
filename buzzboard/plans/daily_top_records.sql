-- Each sliced day's 10 largest distinct counts of lines naming a topic, smallest topic each.
WITH split AS (
    SELECT string_split(line, chr(9)) AS f FROM feed_lines
), kept AS (
    SELECT f[2] AS date, f[24] AS all_names FROM split WHERE len(f) >= 24
), dated AS (
    SELECT CASE WHEN regexp_full_match(left(date, 8), '[0-9]{8}')
                THEN CAST(try_strptime(left(date, 8), '%Y%m%d') AS DATE) END AS day,
           all_names
    FROM kept
), topics AS (
    SELECT day,
           unnest(list_distinct(list_filter(
               list_transform(string_split(nullif(all_names, ''), ';'), lambda p: split_part(p, ',', 1)),
               lambda t: t <> ''))) AS topic
    FROM dated WHERE day IS NOT NULL
), counts AS (
    SELECT day, topic, count(*) AS cnt FROM topics GROUP BY ALL
), per_count AS (
    SELECT day, cnt, min(topic) AS topic FROM counts GROUP BY day, cnt
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY cnt DESC) AS rk FROM per_count
)
SELECT day AS date,
       list(struct_pack(topic := topic, count := cnt) ORDER BY cnt DESC, topic) AS results
FROM ranked WHERE rk <= 10
GROUP BY day
