-- Current members of all groups, numbered ascending, in batches of 1000.
WITH raw AS (SELECT DISTINCT * FROM member_pages),
pages AS (
  SELECT scope_id, scan_ts, "offset",
         TRY_CAST(json_extract(payload, '$.count') AS BIGINT) AS cnt,
         from_json(json_extract(payload, '$.users'), '["BIGINT"]') AS users
  FROM raw
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                  AND json_type(payload, '$.users') = 'ARRAY' ELSE false END
),
ids AS (SELECT DISTINCT scope_id, scan_ts, unnest(users) AS user_id FROM pages),
audit AS (
  SELECT s.scope_id, s.scan_ts, coalesce(d.n, 0) = s.reported_count AS is_complete
  FROM (SELECT scope_id, scan_ts, arg_max_null(cnt, "offset") AS reported_count FROM pages GROUP BY ALL) s
  LEFT JOIN (SELECT scope_id, scan_ts, count(*) AS n FROM ids GROUP BY ALL) d USING (scope_id, scan_ts)
),
complete AS (
  SELECT scope_id, scan_ts, row_number() OVER (PARTITION BY scope_id ORDER BY scan_ts) AS idx
  FROM audit WHERE is_complete
),
present AS (
  SELECT i.scope_id AS group_id, i.user_id, c.idx, c.scan_ts
  FROM ids i JOIN complete c USING (scope_id, scan_ts)
),
changes AS (
  SELECT p.group_id, p.user_id, 'enter' AS action_type, p.scan_ts AS action_dt
  FROM present p
  WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.group_id = p.group_id AND q.user_id = p.user_id AND q.idx = p.idx - 1)
  UNION ALL
  SELECT p.group_id, p.user_id, 'exit' AS action_type, c.scan_ts AS action_dt
  FROM present p JOIN complete c ON c.scope_id = p.group_id AND c.idx = p.idx + 1
  WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.group_id = p.group_id AND q.user_id = p.user_id AND q.idx = p.idx + 1)
)
,
current_users AS (
  SELECT DISTINCT p.user_id FROM present p
  WHERE p.idx = (SELECT max(idx) FROM complete c WHERE c.scope_id = p.group_id)
)
SELECT user_id, row_number() OVER (ORDER BY user_id) AS ordinal,
       (row_number() OVER (ORDER BY user_id) - 1) // 1000 AS batch
FROM current_users
