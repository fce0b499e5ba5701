-- Per member scan: valid pages (objects with users and count), listed ids, distinct ids,
-- the count of the highest-offset page, and whether the distinct ids match it.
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
