SELECT user_pseudo_id,
       event_week AS active_week,
       min(event_week) OVER (PARTITION BY user_pseudo_id) AS first_week,
       ((active_week - first_week) // 7)::INT AS week_number
FROM {{flat_events}}
WHERE user_pseudo_id IS NOT NULL AND event_ts IS NOT NULL
