-- One row per listed id of each branch of every object entry.
WITH raw AS (SELECT DISTINCT * FROM subscription_pages),
batches AS (
  SELECT * FROM raw WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END
),
elems AS (SELECT scan_ts, unnest(json_extract(payload, '$[*]')) AS e FROM batches),
entries AS (
  SELECT scan_ts, CAST(e->>'$.user_id' AS BIGINT) AS user_id, e
  FROM elems WHERE json_type(e) = 'OBJECT' AND e->>'$.user_id' IS NOT NULL
),
branches AS (
  SELECT user_id, 1 AS is_group, scan_ts, coalesce(from_json(e->'$.groups.items', '["BIGINT"]'), []) AS items
  FROM entries WHERE coalesce(json_type(e, '$.groups'), 'NULL') <> 'NULL'
  UNION ALL
  SELECT user_id, 0 AS is_group, scan_ts, coalesce(from_json(e->'$.users.items', '["BIGINT"]'), []) AS items
  FROM entries WHERE coalesce(json_type(e, '$.users'), 'NULL') <> 'NULL'
),
edges AS (SELECT user_id, is_group, unnest(items) AS subscribed_on, scan_ts FROM branches),
current AS (
  SELECT DISTINCT e.user_id, e.is_group, e.subscribed_on, e.scan_ts FROM edges e
  WHERE e.scan_ts = (SELECT max(b.scan_ts) FROM branches b WHERE b.user_id = e.user_id AND b.is_group = e.is_group)
)
SELECT user_id, is_group, subscribed_on, scan_ts FROM edges
