-- Per photo scan: raw items over valid pages (repeats counted), distinct ids, the count of the
-- highest-offset page, and whether the raw items match it.
WITH raw AS (SELECT DISTINCT * FROM photo_pages),
pages AS (
  SELECT scope_id, scan_ts, "offset", TRY_CAST(json_extract(payload, '$.count') AS BIGINT) AS cnt,
         json_extract(payload, '$.items[*]') AS items
  FROM raw
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                  AND json_type(payload, '$.items') = 'ARRAY'
                  AND json_type(payload, '$.count') IN ('UBIGINT', 'BIGINT') ELSE false END
),
per_scan AS (
  SELECT scope_id, scan_ts, CAST(sum(len(items)) AS BIGINT) AS raw_items, arg_max(cnt, "offset") AS reported_count
  FROM pages GROUP BY ALL
),
ids AS (
  SELECT scope_id, scan_ts, count(DISTINCT CAST(item->>'$.id' AS BIGINT)) AS n
  FROM (SELECT scope_id, scan_ts, unnest(items) AS item FROM pages) GROUP BY ALL
)
SELECT s.scope_id, s.scan_ts, s.raw_items, coalesce(i.n, 0) AS distinct_photos, s.reported_count,
       coalesce(s.raw_items = s.reported_count, false) AS is_complete
FROM per_scan s LEFT JOIN ids i USING (scope_id, scan_ts)
