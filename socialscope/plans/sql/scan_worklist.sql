-- Monitored groups, default walls and seed users with their last usable scan, in the order to scan them.
WITH audit AS (
  WITH raw AS (SELECT DISTINCT * FROM member_pages),
  pages AS (
    SELECT scope_id, scan_ts, "offset",
           TRY_CAST(json_extract(payload, '$.count') AS BIGINT) AS cnt,
           from_json(json_extract(payload, '$.users'), '["BIGINT"]') AS users
    FROM raw
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                    AND json_type(payload, '$.users') = 'ARRAY'
                    AND json_type(payload, '$.count') IN ('UBIGINT', 'BIGINT') ELSE false END
  ),
  per_scan AS (
    SELECT scope_id, scan_ts, count(*) AS pages, sum(len(users)) AS listed, arg_max(cnt, "offset") AS reported_count
    FROM pages GROUP BY scope_id, scan_ts
  ),
  ids AS (SELECT DISTINCT scope_id, scan_ts, unnest(users) AS user_id FROM pages),
  distinct_ids AS (SELECT scope_id, scan_ts, count(*) AS n FROM ids GROUP BY scope_id, scan_ts)
  SELECT s.scope_id, s.scan_ts, s.pages, CAST(s.listed AS BIGINT) AS listed,
         coalesce(d.n, 0) AS distinct_users, s.reported_count,
         coalesce(d.n, 0) = s.reported_count AS is_complete
  FROM per_scan s LEFT JOIN distinct_ids d USING (scope_id, scan_ts)
),
seed AS (
  WITH raw AS (SELECT DISTINCT * FROM member_pages),
  pages AS (
    SELECT scope_id, scan_ts, "offset",
           TRY_CAST(json_extract(payload, '$.count') AS BIGINT) AS cnt,
           from_json(json_extract(payload, '$.users'), '["BIGINT"]') AS users
    FROM raw
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                    AND json_type(payload, '$.users') = 'ARRAY'
                    AND json_type(payload, '$.count') IN ('UBIGINT', 'BIGINT') ELSE false END
  ),
  per_scan AS (
    SELECT scope_id, scan_ts, count(*) AS pages, sum(len(users)) AS listed, arg_max(cnt, "offset") AS reported_count
    FROM pages GROUP BY scope_id, scan_ts
  ),
  ids AS (SELECT DISTINCT scope_id, scan_ts, unnest(users) AS user_id FROM pages),
  distinct_ids AS (SELECT scope_id, scan_ts, count(*) AS n FROM ids GROUP BY scope_id, scan_ts),
  latest AS (
    SELECT max(s.scan_ts) AS scan_ts FROM per_scan s LEFT JOIN distinct_ids d USING (scope_id, scan_ts)
    WHERE s.scope_id = 143250877 AND coalesce(d.n, 0) = s.reported_count
  )
  SELECT DISTINCT user_id FROM ids WHERE scope_id = 143250877 AND scan_ts = (SELECT scan_ts FROM latest)
),
entries AS (
  SELECT scan_ts, CAST(e->>'$.user_id' AS BIGINT) AS user_id,
         coalesce(json_type(e, '$.groups'), 'NULL') <> 'NULL' AS has_groups, coalesce(json_type(e, '$.users'), 'NULL') <> 'NULL' AS has_users
  FROM (SELECT scan_ts, unnest(json_extract(payload, '$[*]')) AS e FROM subscription_pages
        WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END)
  WHERE json_type(e) = 'OBJECT' AND e->>'$.user_id' IS NOT NULL
),
scopes AS (
  SELECT 'members' AS kind, group_id AS scope_id,
         (SELECT max(scan_ts) FROM audit a WHERE a.is_complete AND a.scope_id = m.group_id) AS last_scan_ts
  FROM monitor_groups m WHERE is_members_scan_enabled = 1
  UNION ALL
  SELECT 'wall', source_id,
         (SELECT max(scan_ts) FROM post_pages p WHERE p.scope_id = w.source_id
            AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' AND json_type(payload, '$.items') = 'ARRAY' ELSE false END)
  FROM wall_sources w
  UNION ALL
  SELECT 'subscriptions', user_id, (SELECT max(scan_ts) FROM entries e WHERE e.user_id = s.user_id) FROM seed s
)
SELECT kind, scope_id, last_scan_ts,
       row_number() OVER (PARTITION BY kind ORDER BY last_scan_ts NULLS FIRST, scope_id) AS position
FROM scopes
