-- Topics with rank <= 10 by mentions over strict days 2015-03-01 to 2015-03-31.
WITH dated AS (
    SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, all_names
    FROM feed_records
    WHERE regexp_full_match(date, '[0-9]{14}')
), pieces AS (
    SELECT unnest(string_split(nullif(all_names, ''), ';')) AS piece
    FROM dated WHERE day BETWEEN DATE '2015-03-01' AND DATE '2015-03-31'
), counts AS (
    SELECT split_part(piece, ',', 1) AS topic, count(*) AS cnt FROM pieces GROUP BY ALL
), ranked AS (
    SELECT topic, cnt, rank() OVER (ORDER BY cnt DESC) AS rk FROM counts
)
SELECT topic, cnt AS count, CAST(rk AS BIGINT) AS rank FROM ranked WHERE rk <= 10
