-- Per exact list name: rows, distinct users, repeated (user, send time) rows and the send window.
SELECT list_name,
       count(*) AS sends,
       count(DISTINCT user_id) AS distinct_users,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT c2.user_id, c2.sent_at FROM campaign_sends c2
                                         WHERE c2.list_name = c.list_name)) AS repeated_rows,
       count(*) FILTER (WHERE sent_at IS NULL) AS null_sent,
       min(sent_at) AS first_sent,
       max(sent_at) AS last_sent
FROM campaign_sends c
GROUP BY list_name
