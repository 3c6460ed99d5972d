SELECT user_pseudo_id,
       count(*) AS purchases,
       coalesce(sum(value_cents), 0) / 100 AS revenue,
       min(event_ts) AS first_ts,
       max(event_ts) AS last_ts
FROM (SELECT DISTINCT user_pseudo_id, event_ts, event_value, value_cents FROM {{flat_events}} WHERE is_purchase)
WHERE user_pseudo_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY user_pseudo_id
