-- Subscription enters and exits between successive scans carrying each branch.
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
, scans AS (
  SELECT user_id, is_group, scan_ts, row_number() OVER (PARTITION BY user_id, is_group ORDER BY scan_ts) AS idx
  FROM (SELECT DISTINCT user_id, is_group, scan_ts FROM branches)
),
present AS (SELECT DISTINCT e.user_id, e.is_group, e.subscribed_on, s.idx, s.scan_ts FROM edges e JOIN scans s USING (user_id, is_group, scan_ts))
SELECT p.user_id, p.is_group, p.subscribed_on, 'enter' AS action_type, p.scan_ts AS action_dt FROM present p
WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.user_id = p.user_id AND q.is_group = p.is_group
                  AND q.subscribed_on = p.subscribed_on AND q.idx = p.idx - 1)
UNION ALL
SELECT p.user_id, p.is_group, p.subscribed_on, 'exit', s.scan_ts FROM present p
JOIN scans s ON s.user_id = p.user_id AND s.is_group = p.is_group AND s.idx = p.idx + 1
WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.user_id = p.user_id AND q.is_group = p.is_group
                  AND q.subscribed_on = p.subscribed_on AND q.idx = p.idx + 1)
