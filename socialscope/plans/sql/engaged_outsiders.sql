-- Users whose reactions stand on a group's wall and who are not among its current members.
WITH changes AS (
  WITH raw AS (SELECT DISTINCT * FROM member_pages),
  pages AS (
    SELECT scope_id, scan_ts, "offset",
           TRY_CAST(json_extract(payload, '$.count') AS BIGINT) AS cnt,
           from_json(json_extract(payload, '$.users'), '["BIGINT"]') AS users
    FROM raw
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                    AND json_type(payload, '$.users') = 'ARRAY' ELSE false END
  ),
  ids AS (SELECT DISTINCT scope_id, scan_ts, unnest(users) AS user_id FROM pages),
  audit AS (
    SELECT s.scope_id, s.scan_ts, coalesce(d.n, 0) = s.reported_count AS is_complete
    FROM (SELECT scope_id, scan_ts, arg_max_null(cnt, "offset") AS reported_count FROM pages GROUP BY ALL) s
    LEFT JOIN (SELECT scope_id, scan_ts, count(*) AS n FROM ids GROUP BY ALL) d USING (scope_id, scan_ts)
  ),
  complete AS (
    SELECT scope_id, scan_ts, row_number() OVER (PARTITION BY scope_id ORDER BY scan_ts) AS idx
    FROM audit WHERE is_complete
  ),
  present AS (
    SELECT i.scope_id AS group_id, i.user_id, c.idx, c.scan_ts
    FROM ids i JOIN complete c USING (scope_id, scan_ts)
  ),
  changes AS (
    SELECT p.group_id, p.user_id, 'enter' AS action_type, p.scan_ts AS action_dt
    FROM present p
    WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.group_id = p.group_id AND q.user_id = p.user_id AND q.idx = p.idx - 1)
    UNION ALL
    SELECT p.group_id, p.user_id, 'exit' AS action_type, c.scan_ts AS action_dt
    FROM present p JOIN complete c ON c.scope_id = p.group_id AND c.idx = p.idx + 1
    WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.group_id = p.group_id AND q.user_id = p.user_id AND q.idx = p.idx + 1)
  )
  SELECT group_id, user_id, action_type, action_dt FROM changes
),
audit AS (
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
),
reactions AS (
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
),
members AS (
  SELECT group_id, user_id FROM changes GROUP BY group_id, user_id HAVING arg_max(action_type, action_dt) = 'enter'
),
active AS (
  SELECT target_id AS group_id, actor_id AS user_id,
         count(DISTINCT target_post_id) FILTER (WHERE is_like = 1) AS posts_liked,
         count(DISTINCT target_post_id) FILTER (WHERE is_like = 0) AS posts_reposted, max(last_seen) AS last_seen
  FROM reactions WHERE NOT removed AND is_actor_a_user = 1 AND is_target_a_user = 0 GROUP BY target_id, actor_id
)
SELECT group_id, user_id, posts_liked, posts_reposted, last_seen,
       EXISTS (SELECT 1 FROM changes c WHERE c.group_id = a.group_id AND c.user_id = a.user_id) AS was_member
FROM active a
WHERE group_id IN (SELECT scope_id FROM audit WHERE is_complete)
  AND NOT EXISTS (SELECT 1 FROM members m WHERE m.group_id = a.group_id AND m.user_id = a.user_id)
