-- Sends of the default list, exact name match, repeats kept.
SELECT user_id, sent_at
FROM campaign_sends
WHERE list_name = '2017-11-29_similar_groups_tile_1_1'
