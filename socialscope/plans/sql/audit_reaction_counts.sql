-- Distinct signed actors against the count of the highest-offset record, per post, kind and scan.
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
SELECT *, coalesce(distinct_actors = reported_count, false) AS is_complete FROM (
SELECT r.scope_id, r.scan_ts, r.variant, r.post_id, arg_max_null(r.cnt, r.rec_offset) AS reported_count,
       count(DISTINCT r.rec_offset) AS records,
       coalesce((SELECT count(DISTINCT a) FROM post_recs q, unnest(q.items) AS t(a)
                 WHERE q.scope_id = r.scope_id AND q.scan_ts = r.scan_ts AND q.variant = r.variant AND q.post_id = r.post_id), 0) AS distinct_actors
FROM post_recs r GROUP BY ALL)
