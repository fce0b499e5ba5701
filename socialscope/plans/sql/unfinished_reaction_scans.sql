-- Reaction crawls without a closing cursor, with the cursor of their latest landed valid row.
WITH raw AS (SELECT DISTINCT * FROM reaction_pages),
batches AS (
  SELECT * FROM raw WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END
),
cursors AS (
  SELECT scope_id, scan_ts, variant, landed_at, "offset",
         CAST(rec->>'$.non_finished_post' AS BIGINT) AS post, CAST(rec->>'$.non_finished_offset' AS BIGINT) AS off
  FROM (SELECT *, unnest(json_extract(payload, '$[*]')) AS rec FROM batches)
  WHERE json_type(rec) = 'OBJECT' AND (rec->>'$.non_finished_post' IS NOT NULL OR rec->>'$.non_finished_offset' IS NOT NULL)
),
crawls AS (
  SELECT scope_id, scan_ts, variant, count(*) AS batches, max(landed_at) AS last_landed FROM batches GROUP BY ALL
),
finished AS (SELECT DISTINCT scope_id, scan_ts, variant FROM cursors WHERE post = -1 AND off = -1)
SELECT c.scope_id, c.scan_ts, c.variant, c.batches,
       (SELECT any_value(k.post) FROM cursors k WHERE k.scope_id = c.scope_id AND k.scan_ts = c.scan_ts
          AND k.variant = c.variant AND k.landed_at = c.last_landed) AS resume_post,
       (SELECT any_value(k.off) FROM cursors k WHERE k.scope_id = c.scope_id AND k.scan_ts = c.scan_ts
          AND k.variant = c.variant AND k.landed_at = c.last_landed) AS resume_offset
FROM crawls c
WHERE NOT EXISTS (SELECT 1 FROM finished f WHERE f.scope_id = c.scope_id AND f.scan_ts = c.scan_ts AND f.variant = c.variant)
