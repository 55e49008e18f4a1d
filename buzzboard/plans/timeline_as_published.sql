-- The board that each day showed at the start of each month.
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
), dated AS (
    SELECT * FROM boards WHERE date IS NOT NULL
), months AS (
    SELECT unnest(range(
        date_trunc('month', min(written_at)::TIMESTAMP) + INTERVAL 1 MONTH,
        date_trunc('month', max(written_at)::TIMESTAMP) + INTERVAL 2 MONTH, INTERVAL 1 MONTH)) AS as_of
    FROM dated
), shown AS (
    SELECT as_of, d.* FROM months JOIN dated d ON d.written_at::TIMESTAMP < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, date ORDER BY written_at DESC, file DESC, line_no DESC, item DESC) = 1
)
SELECT as_of, date,
       list_transform(
           list_sort(list_transform(result, lambda e: struct_pack(k := -e.count, topic := e.topic))),
           lambda e: struct_pack(topic := e.topic, count := -e.k)) AS result,
       file, written_at,
       (SELECT min(d.written_at) FROM dated d WHERE d.date = shown.date AND d.written_at > shown.written_at) AS replaced_at
FROM shown
