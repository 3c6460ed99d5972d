SELECT date_trunc('hour', event_ts) AS hour_start,
       count(*) FILTER (event_name = 'session_start') AS session_starts,
       count(*) FILTER (event_name = 'view_item') AS item_views,
       count(*) FILTER (event_name = 'add_to_cart') AS cart_adds,
       count(*) FILTER (is_purchase) AS purchases,
       coalesce(sum(value_cents) FILTER (is_purchase), 0) / 100 AS revenue
FROM {{flat_events}}
WHERE event_ts IS NOT NULL
GROUP BY hour_start
