-- Expected page offsets below the reported count that have no valid page.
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
expected AS (
  SELECT scope_id, scan_ts, unnest(range(0, reported_count, 1000)) AS "offset"
  FROM per_scan WHERE reported_count > 0
)
SELECT e.scope_id, e.scan_ts, e."offset" FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM pages p WHERE p.scope_id = e.scope_id AND p.scan_ts = e.scan_ts AND p."offset" = e."offset")
