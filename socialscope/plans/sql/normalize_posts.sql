-- One typed row per item of every distinct valid post page.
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
SELECT source_id, is_posted_by_user, post_id, comments, likes, reposts, views, repost_from_source_id_signed, repost_from_post_id, posted_dt_precise, scan_ts, "offset" FROM posts
