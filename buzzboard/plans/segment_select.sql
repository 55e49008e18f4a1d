-- Lines of segment files named 201503*.gkg.csv.
SELECT segment, line_no, line FROM feed_lines
WHERE regexp_full_match(segment, '201503.*\.gkg\.csv')
