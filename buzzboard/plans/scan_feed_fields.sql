-- Every raw line split on every tab after removing a trailing carriage return.
SELECT segment, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS fields
FROM feed_lines
