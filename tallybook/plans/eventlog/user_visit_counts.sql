SELECT user_pseudo_id,
       count(*) FILTER (event_name = 'page_view') AS page_views,
       count(*) FILTER (event_name = 'session_start') AS session_starts
FROM web_events
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
