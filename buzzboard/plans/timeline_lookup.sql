-- Every day of the saved range with its latest board, NULL when none.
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
), latest AS (
    SELECT date,
           list_transform(
               list_sort(list_transform(result, lambda e: struct_pack(k := -e.count, topic := e.topic))),
               lambda e: struct_pack(topic := e.topic, count := -e.k)) AS result,
           file, written_at
    FROM boards WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY written_at DESC, file DESC, line_no DESC, item DESC) = 1
), days AS (
    SELECT CAST(d AS DATE) AS date
    FROM (SELECT min(date) AS lo, max(date) AS hi FROM latest), range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) AS r(d)
)
SELECT d.date, l.result FROM days d LEFT JOIN latest l ON d.date = l.date
