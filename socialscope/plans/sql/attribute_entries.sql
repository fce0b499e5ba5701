-- Campaign entries with the best source group of the audience as of the list's first send.
WITH params AS (SELECT min(sent_at) AS as_of FROM campaign_sends WHERE list_name = '2017-11-29_similar_groups_tile_1_1'),
mraw AS (SELECT DISTINCT * FROM member_pages WHERE scan_ts <= (SELECT as_of FROM params)),
mpages AS (
  SELECT scope_id, scan_ts, "offset",
         TRY_CAST(json_extract(payload, '$.count') AS BIGINT) AS cnt,
         from_json(json_extract(payload, '$.users'), '["BIGINT"]') AS users
  FROM mraw
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                  AND json_type(payload, '$.users') = 'ARRAY'
                  AND json_type(payload, '$.count') IN ('UBIGINT', 'BIGINT') ELSE false END
),
mids AS (SELECT DISTINCT scope_id, scan_ts, unnest(users) AS user_id FROM mpages),
mcomplete AS (
  SELECT s.scope_id, s.scan_ts
  FROM (SELECT scope_id, scan_ts, arg_max(cnt, "offset") AS rc FROM mpages GROUP BY ALL) s
  LEFT JOIN (SELECT scope_id, scan_ts, count(*) AS n FROM mids GROUP BY ALL) d USING (scope_id, scan_ts)
  WHERE coalesce(d.n, 0) = s.rc
),
mlatest AS (SELECT scope_id, max(scan_ts) AS scan_ts FROM mcomplete GROUP BY ALL),
members AS (SELECT DISTINCT i.scope_id AS group_id, i.user_id FROM mids i JOIN mlatest USING (scope_id, scan_ts)),
seed AS (SELECT user_id FROM members WHERE group_id = 143250877),
sraw AS (SELECT DISTINCT * FROM subscription_pages WHERE scan_ts <= (SELECT as_of FROM params)),
sentries AS (
  SELECT scan_ts, CAST(e->>'$.user_id' AS BIGINT) AS user_id, e
  FROM (SELECT scan_ts, unnest(json_extract(payload, '$[*]')) AS e FROM sraw
        WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END)
  WHERE json_type(e) = 'OBJECT' AND e->>'$.user_id' IS NOT NULL
),
gbranch AS (
  SELECT user_id, scan_ts, coalesce(from_json(e->'$.groups.items', '["BIGINT"]'), []) AS items
  FROM sentries WHERE coalesce(json_type(e, '$.groups'), 'NULL') <> 'NULL'
),
subs AS (
  SELECT DISTINCT b.user_id, unnest(b.items) AS group_id FROM gbranch b
  WHERE b.scan_ts = (SELECT max(c.scan_ts) FROM gbranch c WHERE c.user_id = b.user_id)
),
graw AS (SELECT DISTINCT * FROM group_pages WHERE scan_ts <= (SELECT as_of FROM params)),
gstates AS (
  SELECT DISTINCT CAST(e->>'$.id' AS BIGINT) AS group_id, coalesce(CAST(e->>'$.members_count' AS BIGINT), 0) AS members_count, scan_ts
  FROM (SELECT scan_ts, unnest(json_extract(payload, '$[*]')) AS e FROM graw
        WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END)
  WHERE json_type(e) = 'OBJECT' AND e->>'$.id' IS NOT NULL
),
sizes AS (SELECT group_id, arg_max(members_count, scan_ts) AS members_count FROM gstates GROUP BY ALL),
chosen AS (
  SELECT s.group_id, count(DISTINCT s.user_id) AS seed_users, z.members_count,
         count(DISTINCT s.user_id) / z.members_count AS k
  FROM subs s JOIN seed USING (user_id) JOIN sizes z USING (group_id)
  WHERE s.group_id <> 143250877 AND z.members_count > 0
  GROUP BY s.group_id, z.members_count
  ORDER BY k DESC, group_id LIMIT 10
),
scored AS (
  SELECT m.user_id, m.group_id, g.k,
         row_number() OVER (PARTITION BY m.user_id ORDER BY g.k DESC, m.group_id) AS rn,
         sum(g.k) OVER (PARTITION BY m.user_id) AS sum_k
  FROM members m JOIN chosen g USING (group_id)
  WHERE m.user_id NOT IN (SELECT user_id FROM seed)
),
audience AS (
  SELECT user_id, group_id AS best_group_id, k AS best_k,
         count(*) OVER (PARTITION BY group_id) AS best_cnt_users, sum_k
  FROM scored WHERE rn = 1
),
raw AS (SELECT DISTINCT * FROM member_pages WHERE scope_id = 143250877),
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
),
recipients AS (SELECT user_id, sent_at FROM campaign_sends WHERE list_name = '2017-11-29_similar_groups_tile_1_1'),
entries AS (
  SELECT c.action_dt, c.user_id, r.sent_at FROM changes c JOIN recipients r USING (user_id)
  WHERE c.group_id = 143250877 AND c.action_type = 'enter'
),
attributed AS (
  SELECT e.action_dt, e.user_id, a.best_group_id, a.best_k, a.best_cnt_users
  FROM entries e LEFT JOIN audience a USING (user_id)
),
conv AS (
  SELECT best_group_id, best_k, count(*) AS entries, max(best_cnt_users) AS audience_size,
         CASE WHEN max(best_cnt_users) <> 0 THEN count(*) / max(best_cnt_users) END AS conversion
  FROM attributed GROUP BY best_group_id, best_k
)
SELECT action_dt, user_id, best_group_id, best_k, best_cnt_users FROM attributed
