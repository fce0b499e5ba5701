-- The most populous album's photos in its owner's latest photo scan, as keys in source order.
WITH raw AS (SELECT DISTINCT * FROM photo_pages),
pages AS (
  SELECT scope_id, scan_ts, "offset", landed_at, json_extract(payload, '$.items[*]') AS items
  FROM raw
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                  AND json_type(payload, '$.items') = 'ARRAY' ELSE false END
),
items AS (
  SELECT scope_id, scan_ts, "offset", landed_at, unnest(items) AS item, generate_subscripts(items, 1) AS pos
  FROM pages
),
choice AS (
  SELECT scope_id, CAST(item->>'$.album_id' AS BIGINT) AS album_id, count(*) AS n
  FROM items GROUP BY ALL ORDER BY n DESC, scope_id, album_id LIMIT 1
),
latest AS (SELECT max(scan_ts) AS scan_ts FROM photo_pages WHERE scope_id = (SELECT scope_id FROM choice)),
ordered AS (
  SELECT item, row_number() OVER (ORDER BY "offset", landed_at, pos) - 1 AS position
  FROM items
  WHERE scope_id = (SELECT scope_id FROM choice) AND scan_ts = (SELECT scan_ts FROM latest)
)
SELECT position, CAST(item->>'$.owner_id' AS BIGINT) || '_' || CAST(item->>'$.id' AS BIGINT) AS photo_key,
       CAST(item->>'$.album_id' AS BIGINT) AS album_id
FROM ordered
WHERE CAST(item->>'$.album_id' AS BIGINT) = (SELECT album_id FROM choice)
