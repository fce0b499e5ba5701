-- Counters per post and scan (highest offset wins) with the change since the previous scan.
WITH raw AS (SELECT DISTINCT * FROM post_pages),
pages AS (
  SELECT scope_id, scan_ts, "offset", payload FROM raw
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                  AND json_type(payload, '$.items') = 'ARRAY' ELSE false END
),
items AS (SELECT scope_id, scan_ts, "offset", unnest(json_extract(payload, '$.items[*]')) AS item FROM pages),
posts AS (
  SELECT abs(scope_id) AS source_id,
         CASE WHEN scope_id > 0 THEN 1 ELSE 0 END AS is_posted_by_user,
         CAST(item->>'$.id' AS BIGINT) AS post_id,
         coalesce(CAST(item->>'$.comments.count' AS BIGINT), 0) AS comments,
         coalesce(CAST(item->>'$.likes.count' AS BIGINT), 0) AS likes,
         coalesce(CAST(item->>'$.reposts.count' AS BIGINT), 0) AS reposts,
         coalesce(CAST(item->>'$.views.count' AS BIGINT), -1) AS views,
         coalesce(CAST(item->>'$.copy_history[0].owner_id' AS BIGINT), 0) AS repost_from_source_id_signed,
         coalesce(CAST(item->>'$.copy_history[0].id' AS BIGINT), 0) AS repost_from_post_id,
         make_timestamp(CAST(item->>'$.date' AS BIGINT) * 1000000) AS posted_dt_precise,
         scan_ts, "offset",
         CAST(item->>'$.date' AS BIGINT) AS post_date,
         CAST(epoch(CAST(CAST(scan_ts AS DATE) AS TIMESTAMP)) AS BIGINT) - 10 * 86400 AS cutoff
  FROM items
)
, states AS (
  SELECT source_id, is_posted_by_user, post_id, scan_ts, likes, comments, reposts, views FROM (
    SELECT *, row_number() OVER (PARTITION BY source_id, is_posted_by_user, post_id, scan_ts ORDER BY "offset" DESC) AS rn
    FROM posts) WHERE rn = 1
)
SELECT c.source_id, c.is_posted_by_user, c.post_id, c.scan_ts, c.likes, c.comments, c.reposts, c.views,
       p.scan_ts AS prev_scan_ts, c.likes - p.likes AS likes_delta, c.comments - p.comments AS comments_delta,
       c.reposts - p.reposts AS reposts_delta,
       CASE WHEN c.views <> -1 AND p.views <> -1 THEN c.views - p.views END AS views_delta
FROM states c
LEFT JOIN states p ON p.source_id = c.source_id AND p.is_posted_by_user = c.is_posted_by_user AND p.post_id = c.post_id
  AND p.scan_ts = (SELECT max(q.scan_ts) FROM states q WHERE q.source_id = c.source_id
                   AND q.is_posted_by_user = c.is_posted_by_user AND q.post_id = c.post_id AND q.scan_ts < c.scan_ts)
