-- One row per person known from any source, each column counted on its own.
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
current AS (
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
  SELECT p.group_id, p.user_id,
         (SELECT max(action_dt) FROM changes ch WHERE ch.group_id = p.group_id AND ch.user_id = p.user_id
            AND ch.action_type = 'enter') AS since
  FROM present p
  WHERE p.idx = (SELECT max(idx) FROM complete c WHERE c.scope_id = p.group_id)
),
subs AS (
  WITH raw AS (SELECT DISTINCT * FROM subscription_pages),
  batches AS (
    SELECT * FROM raw WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END
  ),
  elems AS (SELECT scan_ts, unnest(json_extract(payload, '$[*]')) AS e FROM batches),
  entries AS (
    SELECT scan_ts, CAST(e->>'$.user_id' AS BIGINT) AS user_id, e
    FROM elems WHERE json_type(e) = 'OBJECT' AND e->>'$.user_id' IS NOT NULL
  ),
  branches AS (
    SELECT user_id, 1 AS is_group, scan_ts, coalesce(from_json(e->'$.groups.items', '["BIGINT"]'), []) AS items
    FROM entries WHERE coalesce(json_type(e, '$.groups'), 'NULL') <> 'NULL'
    UNION ALL
    SELECT user_id, 0 AS is_group, scan_ts, coalesce(from_json(e->'$.users.items', '["BIGINT"]'), []) AS items
    FROM entries WHERE coalesce(json_type(e, '$.users'), 'NULL') <> 'NULL'
  ),
  edges AS (SELECT user_id, is_group, unnest(items) AS subscribed_on, scan_ts FROM branches),
  current AS (
    SELECT DISTINCT e.user_id, e.is_group, e.subscribed_on, e.scan_ts FROM edges e
    WHERE e.scan_ts = (SELECT max(b.scan_ts) FROM branches b WHERE b.user_id = e.user_id AND b.is_group = e.is_group)
  )
  SELECT user_id, is_group, subscribed_on, scan_ts FROM current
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
entries AS (
  SELECT scan_ts, CAST(e->>'$.user_id' AS BIGINT) AS user_id,
         coalesce(json_type(e, '$.groups'), 'NULL') <> 'NULL' AS has_groups, coalesce(json_type(e, '$.users'), 'NULL') <> 'NULL' AS has_users
  FROM (SELECT scan_ts, unnest(json_extract(payload, '$[*]')) AS e FROM subscription_pages
        WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END)
  WHERE json_type(e) = 'OBJECT' AND e->>'$.user_id' IS NOT NULL
),
people AS (
  SELECT user_id FROM changes UNION SELECT user_id FROM campaign_sends UNION SELECT user_id FROM entries
  UNION SELECT subscribed_on FROM subs WHERE is_group = 0 UNION SELECT actor_id FROM reactions WHERE is_actor_a_user = 1
),
now_in AS (
  SELECT user_id, count(*) AS n FROM current GROUP BY user_id
),
ever_in AS (
  SELECT user_id, count(DISTINCT group_id) AS n FROM changes WHERE action_type = 'enter' GROUP BY user_id
),
scanned AS (
  SELECT user_id, bool_or(has_groups) AS has_groups, bool_or(has_users) AS has_users FROM entries GROUP BY user_id
),
lists AS (
  SELECT user_id, count(*) FILTER (WHERE is_group = 1) AS on_groups, count(*) FILTER (WHERE is_group = 0) AS on_users
  FROM subs GROUP BY user_id
),
followed AS (
  SELECT subscribed_on AS user_id, count(DISTINCT user_id) AS n FROM subs WHERE is_group = 0 GROUP BY subscribed_on
),
reacted AS (
  SELECT actor_id AS user_id, count(*) FILTER (WHERE is_like = 1) AS liked, count(*) FILTER (WHERE is_like = 0) AS reposted
  FROM reactions WHERE is_actor_a_user = 1 AND NOT removed GROUP BY actor_id
),
sent AS (
  SELECT user_id, count(*) AS n, max(sent_at) AS last_sent
  FROM (SELECT DISTINCT user_id, list_name, sent_at FROM campaign_sends) GROUP BY user_id
)
SELECT p.user_id, coalesce(i.n, 0) AS groups_now, coalesce(v.n, 0) - coalesce(i.n, 0) AS groups_left,
       CASE WHEN c.has_groups THEN coalesce(l.on_groups, 0) END AS subscriptions,
       CASE WHEN c.has_users THEN coalesce(l.on_users, 0) END AS follows,
       coalesce(f.n, 0) AS followers, coalesce(r.liked, 0) AS posts_liked, coalesce(r.reposted, 0) AS posts_reposted,
       coalesce(s.n, 0) AS messages, s.last_sent
FROM people p LEFT JOIN now_in i USING (user_id) LEFT JOIN ever_in v USING (user_id) LEFT JOIN scanned c USING (user_id)
LEFT JOIN lists l USING (user_id) LEFT JOIN followed f USING (user_id) LEFT JOIN reacted r USING (user_id) LEFT JOIN sent s USING (user_id)
