-- One row per segment and line number with the number of delivered copies.
SELECT segment, line_no, any_value(line) AS line, count(*) AS copies
FROM feed_lines GROUP BY segment, line_no
