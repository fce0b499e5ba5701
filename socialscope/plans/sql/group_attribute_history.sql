-- Versions of name and screen name per group with validity intervals.
WITH raw AS (SELECT DISTINCT * FROM group_pages),
batches AS (
  SELECT * FROM raw WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END
),
elems AS (SELECT scan_ts, unnest(json_extract(payload, '$[*]')) AS e FROM batches),
groups_rows AS (
  SELECT CAST(e->>'$.id' AS BIGINT) AS group_id, e->>'$.name' AS name, e->>'$.screen_name' AS screen_name,
         coalesce(CAST(e->>'$.members_count' AS BIGINT), 0) AS members_count,
         coalesce(e->>'$.deactivated' = 'banned', false) AS is_banned, scan_ts
  FROM elems WHERE json_type(e) = 'OBJECT' AND e->>'$.id' IS NOT NULL
),
states AS (SELECT DISTINCT group_id, name, screen_name, members_count, is_banned, scan_ts FROM groups_rows)
, marked AS (
  SELECT *, lag(name) OVER w AS prev_name, lag(screen_name) OVER w AS prev_screen, lag(scan_ts) OVER w AS prev_ts
  FROM states WINDOW w AS (PARTITION BY group_id ORDER BY scan_ts)
),
starts AS (
  SELECT * FROM marked
  WHERE prev_ts IS NULL OR name IS DISTINCT FROM prev_name OR screen_name IS DISTINCT FROM prev_screen
)
SELECT group_id, name, screen_name, members_count, scan_ts AS valid_from,
       lead(scan_ts) OVER (PARTITION BY group_id ORDER BY scan_ts) AS valid_to
FROM starts
