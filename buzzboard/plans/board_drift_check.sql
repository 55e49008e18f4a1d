-- Saved latest boards against mention boards recomputed from the feed, per day with both.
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
), dated AS (
    SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, all_names
    FROM feed_records WHERE regexp_full_match(date, '[0-9]{14}')
), pieces AS (
    SELECT day, unnest(string_split(nullif(all_names, ''), ';')) AS piece FROM dated WHERE day IS NOT NULL
), counts AS (
    SELECT day, split_part(piece, ',', 1) AS topic, count(*) AS cnt FROM pieces GROUP BY ALL
), computed AS (
    SELECT day AS date, list(struct_pack(topic := topic, count := cnt) ORDER BY cnt DESC, topic) AS result
    FROM (SELECT * FROM counts QUALIFY rank() OVER (PARTITION BY day ORDER BY cnt DESC) <= 10)
    GROUP BY day
)
SELECT l.date, len(l.result) AS saved_topics, len(c.result) AS computed_topics,
       len(list_intersect(list_transform(l.result, lambda e: e.topic), list_transform(c.result, lambda e: e.topic))) AS common,
       list_sort(l.result) = list_sort(c.result) AS same
FROM latest l JOIN computed c ON l.date = c.date
