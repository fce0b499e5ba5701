-- Users sent messages on at least two lists, with the sorted list names and their earliest send.
SELECT user_id, count(DISTINCT list_name) AS lists, list_sort(list(DISTINCT list_name)) AS list_names,
       min(sent_at) AS first_sent
FROM campaign_sends GROUP BY user_id HAVING count(DISTINCT list_name) >= 2
