-- One row per listed id of every distinct member page that is an object with a users array.
WITH raw AS (SELECT DISTINCT * FROM member_pages),
pages AS (
  SELECT scope_id, scan_ts, "offset", from_json(json_extract(payload, '$.users'), '["BIGINT"]') AS users
  FROM raw
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                  AND json_type(payload, '$.users') = 'ARRAY' ELSE false END
)
SELECT scope_id AS group_id, unnest(users) AS user_id, scan_ts, "offset" FROM pages
