-- Records naming a leaderboard topic in each map cell, for five zoom levels.
WITH dated AS (
    SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, row_number() OVER () AS record, *,
           list_transform(string_split(nullif(all_names, ''), ';'), lambda p: split_part(p, ',', 1)) AS topics
    FROM feed_records WHERE regexp_full_match(date, '[0-9]{14}') AND try_strptime(date, '%Y%m%d%H%M%S') IS NOT NULL
), counts AS (
    SELECT day, topic, count(*) AS cnt FROM dated, unnest(topics) AS t(topic) GROUP BY ALL
), board AS (
    SELECT day, topic FROM counts QUALIFY rank() OVER (PARTITION BY day ORDER BY cnt DESC) <= 10
), naming AS (
    SELECT DISTINCT day, topic, record
    FROM (SELECT day, record, unnest(topics) AS topic FROM dated) SEMI JOIN board USING (day, topic)
), fields AS (
    SELECT record, string_split(place, '#') AS f FROM dated, unnest(string_split(v2_locations, ';')) AS t(place)
), points AS (
    SELECT DISTINCT record, CAST(f[5] AS DOUBLE) AS lat, CAST(f[6] AS DOUBLE) AS lon
    FROM fields
    WHERE len(f) = 7 AND regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[6], '-?[0-9]+(\.[0-9]+)?')
      AND TRY_CAST(f[5] AS DOUBLE) BETWEEN -90 AND 90 AND TRY_CAST(f[6] AS DOUBLE) BETWEEN -180 AND 180
), cells AS (
    SELECT DISTINCT record, CAST(zoom AS INTEGER) AS zoom,
           CAST(least(floor((lat + 90) / (180 / pow(2, zoom))), pow(2, zoom) - 1) AS INTEGER) AS cell_row,
           CAST(least(floor((lon + 180) / (180 / pow(2, zoom))), pow(2, zoom + 1) - 1) AS INTEGER) AS cell_column
    FROM points, range(5) AS z(zoom)
)
SELECT day AS date, topic, zoom, cell_row, cell_column, count(*) AS records
FROM naming JOIN cells USING (record) GROUP BY ALL
