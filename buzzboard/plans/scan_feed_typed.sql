-- Non-blank raw lines typed into the 27 feed columns: no quoting, empty fields NULL.
WITH split AS (
    SELECT segment, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
    FROM feed_lines WHERE regexp_replace(line, '\r$', '') <> ''
)
SELECT segment, line_no,
       nullif(f[1], '') AS gkg_record_id,
       CASE WHEN regexp_full_match(f[2], '[0-9]{14}') THEN CAST(try_strptime(f[2], '%Y%m%d%H%M%S') AS DATE) END AS date,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS source_collection_identifier,
       nullif(f[4], '') AS source_common_name,
       nullif(f[5], '') AS document_identifier,
       nullif(f[6], '') AS counts,
       nullif(f[7], '') AS v2_counts,
       nullif(f[8], '') AS themes,
       nullif(f[9], '') AS v2_themes,
       nullif(f[10], '') AS locations,
       nullif(f[11], '') AS v2_locations,
       nullif(f[12], '') AS persons,
       nullif(f[13], '') AS v2_persons,
       nullif(f[14], '') AS organizations,
       nullif(f[15], '') AS v2_organizations,
       nullif(f[16], '') AS v2_tone,
       nullif(f[17], '') AS dates,
       nullif(f[18], '') AS gcam,
       nullif(f[19], '') AS sharing_image,
       nullif(f[20], '') AS related_images,
       nullif(f[21], '') AS social_image_embeds,
       nullif(f[22], '') AS social_video_embeds,
       nullif(f[23], '') AS quotations,
       nullif(f[24], '') AS all_names,
       nullif(f[25], '') AS amounts,
       nullif(f[26], '') AS translation_info,
       nullif(f[27], '') AS extras
FROM split
