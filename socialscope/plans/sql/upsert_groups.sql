-- Latest state per group, labelled against its previous scan.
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
, ranked AS (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY scan_ts DESC) AS rn FROM states)
SELECT c.group_id, c.name, c.screen_name, c.members_count, c.is_banned, c.scan_ts AS last_scan_ts,
       CASE WHEN p.group_id IS NULL THEN 'insert'
            WHEN c.name IS DISTINCT FROM p.name OR c.screen_name IS DISTINCT FROM p.screen_name
              OR c.members_count <> p.members_count OR c.is_banned <> p.is_banned THEN 'update'
            ELSE 'same' END AS change
FROM ranked c LEFT JOIN ranked p ON p.group_id = c.group_id AND p.rn = 2
WHERE c.rn = 1
