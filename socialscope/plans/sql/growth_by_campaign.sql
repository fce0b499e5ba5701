-- Entries into the target group by the list written last before each, found entry by entry.
WITH changes AS (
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
  SELECT group_id, user_id, action_type, action_dt FROM changes
),
audit AS (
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
entries AS (
  SELECT user_id, action_dt,
         (SELECT list_name FROM campaign_sends s WHERE s.user_id = c.user_id AND s.sent_at < c.action_dt
          ORDER BY sent_at DESC, list_name LIMIT 1) AS list_name,
         NOT EXISTS (SELECT 1 FROM changes x WHERE x.group_id = c.group_id AND x.user_id = c.user_id
                       AND x.action_type = 'exit' AND x.action_dt > c.action_dt) AS stayed
  FROM changes c
  WHERE group_id = 143250877 AND action_type = 'enter'
    AND action_dt > (SELECT min(scan_ts) FROM audit WHERE is_complete AND scope_id = 143250877)
),
lists AS (
  SELECT list_name, count(DISTINCT user_id) AS recipients FROM campaign_sends GROUP BY list_name
  UNION ALL SELECT NULL, NULL
)
SELECT l.list_name, any_value(l.recipients) AS recipients, count(e.user_id) AS entries,
       count(e.user_id) FILTER (WHERE e.stayed) AS stayed,
       CASE WHEN count(e.user_id) > 0 THEN count(e.user_id) FILTER (WHERE e.stayed) / count(e.user_id) END AS stay_rate
FROM lists l LEFT JOIN entries e ON e.list_name IS NOT DISTINCT FROM l.list_name GROUP BY l.list_name
