-- One row per post object of every wall response line (the first wall element is the total).
WITH lines AS (
  SELECT line_no, line FROM wall_dumps
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND json_type(line, '$.error') IS NULL
                  AND json_type(line, '$.response.wall') = 'ARRAY' ELSE false END
),
walls AS (SELECT line_no, json_extract(line, '$.response.wall[*]') AS wall FROM lines),
posts AS (
  SELECT line_no, TRY_CAST(wall[1] AS BIGINT) AS wall_total, unnest(wall[2:]) AS p FROM walls
)
SELECT line_no, wall_total, CAST(p->>'$.to_id' AS BIGINT) AS owner_id, CAST(p->>'$.id' AS BIGINT) AS post_id,
       CAST(p->>'$.from_id' AS BIGINT) AS from_id,
       make_timestamp(CAST(p->>'$.date' AS BIGINT) * 1000000) AS posted_at,
       p->>'$.text' AS text,
       CAST(p->>'$.comments.count' AS BIGINT) AS comments, CAST(p->>'$.likes.count' AS BIGINT) AS likes,
       CAST(p->>'$.reposts.count' AS BIGINT) AS reposts,
       coalesce(CAST(p->>'$.copy_history[0].owner_id' AS BIGINT), 0) AS repost_from_owner_id,
       coalesce(CAST(p->>'$.copy_history[0].id' AS BIGINT), 0) AS repost_from_post_id
FROM posts WHERE json_type(p) = 'OBJECT'
