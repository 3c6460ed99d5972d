SELECT user_pseudo_id, count(*) AS event_count, (sum(count(*)) OVER ())::BIGINT AS total_events
FROM web_events
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
QUALIFY event_count * 100 >= total_events
