-- Latest landed attributes of the 200000 most subscribed groups.
WITH raw AS (SELECT DISTINCT * FROM group_pages),
batches AS (
  SELECT * FROM raw WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END
),
elems AS (SELECT scan_ts, unnest(json_extract(payload, '$[*]')) AS e FROM batches),
groups_rows AS (
  SELECT CAST(e->>'$.id' AS BIGINT) AS group_id, e->>'$.name' AS name, e->>'$.screen_name' AS screen_name,
         coalesce(CAST(e->>'$.members_count' AS BIGINT), 0) AS members_count,
         coalesce(e->>'$.deactivated' = 'banned', false) AS is_banned, scan_ts
  FROM elems WHERE json_type(e) = 'OBJECT' AND e->>'$.id' IS NOT NULL
),
states AS (SELECT DISTINCT group_id, name, screen_name, members_count, is_banned, scan_ts FROM groups_rows),
sraw AS (SELECT DISTINCT * FROM subscription_pages),
sbatches AS (
  SELECT * FROM sraw WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END
),
selems AS (SELECT scan_ts, unnest(json_extract(payload, '$[*]')) AS e FROM sbatches),
entries AS (
  SELECT scan_ts, CAST(e->>'$.user_id' AS BIGINT) AS user_id, e
  FROM selems WHERE json_type(e) = 'OBJECT' AND e->>'$.user_id' IS NOT NULL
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
, popularity AS (
  SELECT subscribed_on AS group_id, count(DISTINCT user_id) AS users_with_grp FROM current WHERE is_group = 1 GROUP BY ALL
),
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY users_with_grp DESC, group_id) AS position FROM popularity)
  WHERE position <= 200000
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY scan_ts DESC) AS rn FROM states) WHERE rn = 1
)
SELECT l.group_id, l.name, l.screen_name, l.members_count, l.is_banned, t.users_with_grp, l.scan_ts AS info_scan_ts
FROM latest l JOIN top t USING (group_id)
