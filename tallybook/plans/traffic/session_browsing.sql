-- The figures from which a session's chance of a purchase is judged.
SELECT user_pseudo_id,
       session_id,
       count(*) FILTER (event_name = 'page_view') AS page_views,
       count(*) FILTER (event_name = 'view_item') AS item_views,
       coalesce(sum(msec) FILTER (event_name IN ('page_view', 'view_item')), 0)::BIGINT AS browse_msec,
       bool_or(is_purchase) AS purchased,
       if(year(min(event_ts)) < 2021, 'train', 'test') AS fold
FROM {{flat_events}}
WHERE session_key IS NOT NULL AND event_ts IS NOT NULL
GROUP BY user_pseudo_id, session_id
