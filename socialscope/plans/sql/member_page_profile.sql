-- Per distinct valid member page: offset, reported count, last offset, listed and distinct ids.
WITH raw AS (SELECT DISTINCT * FROM member_pages),
pages AS (
  SELECT scope_id, scan_ts, "offset",
         TRY_CAST(json_extract(payload, '$.count') AS BIGINT) AS cnt,
         TRY_CAST(json_extract(payload, '$.last_offset') AS BIGINT) AS last_offset,
         from_json(json_extract(payload, '$.users'), '["BIGINT"]') AS users
  FROM raw
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                  AND json_type(payload, '$.users') = 'ARRAY' ELSE false END
)
SELECT scope_id, scan_ts, "offset", cnt AS reported_count, last_offset,
       CAST(len(users) AS BIGINT) AS users, CAST(len(list_distinct(users)) AS BIGINT) AS distinct_users
FROM pages
