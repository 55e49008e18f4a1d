-- Per segment file: lines, and lines of each defect kind.
WITH clean AS (
    SELECT segment, line_no, regexp_replace(line, '\r$', '') AS line FROM feed_lines
), split AS (
    SELECT *, string_split(line, chr(9)) AS f FROM clean
)
SELECT segment,
       count(*) AS lines,
       count(*) FILTER (WHERE line = '') AS blank,
       count(*) FILTER (WHERE line <> '' AND len(f) < 27) AS short,
       count(*) FILTER (WHERE len(f) > 27) AS long,
       count(*) FILTER (WHERE len(f) >= 2 AND (NOT regexp_full_match(f[2], '[0-9]{14}')
                        OR try_strptime(f[2], '%Y%m%d%H%M%S') IS NULL)) AS bad_date,
       count(*) FILTER (WHERE len(f) >= 24 AND f[24] = '') AS no_names,
       count(*) - count(DISTINCT (line_no, line)) AS repeated
FROM split GROUP BY segment
