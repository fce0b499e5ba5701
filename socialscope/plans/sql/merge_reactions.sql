-- Reactions ever seen, with first and last sighting, removed when absent from the post's latest scan.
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
, latest AS (
  SELECT abs(scope_id) AS target_id, CASE WHEN scope_id > 0 THEN 1 ELSE 0 END AS is_target_a_user, post_id AS target_post_id,
         CASE WHEN variant = 'likes' THEN 1 ELSE 0 END AS is_like, max(scan_ts) AS latest_scan_ts
  FROM post_recs GROUP BY ALL
)
SELECT f.is_like, f.actor_id, f.is_actor_a_user, f.target_id, f.target_post_id, f.is_target_a_user,
       min(f.scan_ts) AS first_seen, max(f.scan_ts) AS last_seen,
       max(f.scan_ts) < any_value(l.latest_scan_ts) AS removed
FROM flat f JOIN latest l USING (target_id, is_target_a_user, target_post_id, is_like)
GROUP BY f.is_like, f.actor_id, f.is_actor_a_user, f.target_id, f.target_post_id, f.is_target_a_user
