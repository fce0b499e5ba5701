-- Call offsets below each post's reported count, per scan and kind, with no landed record.
WITH raw AS (SELECT DISTINCT * FROM reaction_pages),
batches AS (
  SELECT * FROM raw WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END
),
recs AS (SELECT scope_id, scan_ts, variant, unnest(json_extract(payload, '$[*]')) AS rec FROM batches),
post_recs AS (
  SELECT scope_id, scan_ts, variant, CAST(rec->>'$.post_id' AS BIGINT) AS post_id,
         CAST(rec->>'$.offset' AS BIGINT) AS rec_offset, CAST(rec->>'$.count' AS BIGINT) AS cnt,
         coalesce(from_json(rec->'$.items', '["BIGINT"]'), []) AS items
  FROM recs WHERE json_type(rec) = 'OBJECT' AND rec->>'$.post_id' IS NOT NULL
),
flat AS (
  SELECT CASE WHEN variant = 'likes' THEN 1 ELSE 0 END AS is_like, abs(a) AS actor_id,
         CASE WHEN a > 0 THEN 1 ELSE 0 END AS is_actor_a_user, abs(scope_id) AS target_id, post_id AS target_post_id,
         CASE WHEN scope_id > 0 THEN 1 ELSE 0 END AS is_target_a_user, scan_ts
  FROM post_recs, unnest(items) AS t(a)
)
, calls AS (
  SELECT scope_id, scan_ts, variant, post_id, arg_max_null(cnt, rec_offset) AS reported_count
  FROM post_recs GROUP BY ALL
),
expected AS (
  SELECT scope_id, scan_ts, variant, post_id, unnest(range(0, reported_count, 1000)) AS "offset"
  FROM calls WHERE reported_count > 0
)
SELECT e.scope_id, e.scan_ts, e.variant, e.post_id, e."offset" FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM post_recs r WHERE r.scope_id = e.scope_id AND r.scan_ts = e.scan_ts
                  AND r.variant = e.variant AND r.post_id = e.post_id AND r.rec_offset = e."offset")
