-- Each complete member scan against the member count of the latest group info at or before it.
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
mraw AS (SELECT DISTINCT * FROM member_pages),
pages AS (
  SELECT scope_id, scan_ts, "offset",
         TRY_CAST(json_extract(payload, '$.count') AS BIGINT) AS cnt,
         from_json(json_extract(payload, '$.users'), '["BIGINT"]') AS users
  FROM mraw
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
complete AS (
  SELECT s.scope_id AS group_id, s.scan_ts, coalesce(d.n, 0) AS scanned
  FROM per_scan s LEFT JOIN distinct_ids d USING (scope_id, scan_ts)
  WHERE coalesce(d.n, 0) = s.reported_count
)
SELECT c.group_id, c.scan_ts, c.scanned, i.members_count AS info_count, i.scan_ts AS info_scan_ts,
       c.scanned - i.members_count AS difference
FROM complete c LEFT JOIN states i ON i.group_id = c.group_id
  AND i.scan_ts = (SELECT max(q.scan_ts) FROM states q WHERE q.group_id = c.group_id AND q.scan_ts <= c.scan_ts)
