-- People whom seed users follow, and how much more often than all users.
WITH seed AS (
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
  distinct_ids AS (SELECT scope_id, scan_ts, count(*) AS n FROM ids GROUP BY scope_id, scan_ts),
  latest AS (
    SELECT max(s.scan_ts) AS scan_ts FROM per_scan s LEFT JOIN distinct_ids d USING (scope_id, scan_ts)
    WHERE s.scope_id = 143250877 AND coalesce(d.n, 0) = s.reported_count
  )
  SELECT DISTINCT user_id FROM ids WHERE scope_id = 143250877 AND scan_ts = (SELECT scan_ts FROM latest)
),
subscriptions AS (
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
follows AS (SELECT user_id, subscribed_on, user_id IN (SELECT user_id FROM seed) AS in_seed FROM subscriptions WHERE is_group = 0)
SELECT subscribed_on AS person_id,
       count(DISTINCT user_id) FILTER (WHERE in_seed) AS seed_followers,
       count(DISTINCT user_id) AS all_followers,
       (count(DISTINCT user_id) FILTER (WHERE in_seed) / (SELECT count(DISTINCT user_id) FROM follows WHERE in_seed))
         / (count(DISTINCT user_id) / (SELECT count(DISTINCT user_id) FROM follows)) AS lift,
       subscribed_on IN (SELECT user_id FROM seed) AS is_member
FROM follows GROUP BY subscribed_on HAVING bool_or(in_seed)
