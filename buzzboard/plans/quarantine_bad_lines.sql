-- Raw lines that are blank, under 24 fields, or without a strict date, with the first reason.
WITH clean AS (
    SELECT segment, line_no, regexp_replace(line, '\r$', '') AS line FROM feed_lines
), tagged AS (
    SELECT segment, line_no, line,
           CASE WHEN line = '' THEN 'blank'
                WHEN len(string_split(line, chr(9))) < 24 THEN 'short'
                WHEN NOT regexp_full_match(string_split(line, chr(9))[2], '[0-9]{14}')
                     OR try_strptime(string_split(line, chr(9))[2], '%Y%m%d%H%M%S') IS NULL THEN 'bad_date'
           END AS reason
    FROM clean
)
SELECT segment, line_no, reason, line FROM tagged WHERE reason IS NOT NULL
