-- Least and greatest valid board day.
WITH readable AS (
    SELECT file, line_no, written_at, body FROM board_files WHERE json_valid(body)
), listed AS (
    SELECT file, line_no, written_at,
           CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') ELSE [json(body)] END AS bs
    FROM readable
), raw AS (
    SELECT file, line_no, written_at, CAST(i AS INTEGER) AS item, bs[i] AS b
    FROM listed, range(1, len(bs) + 1) AS r(i)
), boards AS (
    SELECT file, line_no, item, written_at,
           CASE WHEN regexp_full_match(coalesce(b->>'date', b->>'data'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(coalesce(b->>'date', b->>'data') AS DATE) END AS date,
           list_transform(
               list_transform(
                   json_extract(coalesce(b->'result', b->'results'), '$[*]'),
                   lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json(e->>'$') ELSE e END),
               lambda e: struct_pack(topic := e->>'topic', count := TRY_CAST(e->>'count' AS BIGINT))
           ) AS result
    FROM raw
)
SELECT min(date) AS first_day, max(date) AS last_day FROM boards
