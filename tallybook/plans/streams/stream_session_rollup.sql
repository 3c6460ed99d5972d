SELECT user_pseudo_id,
       session_id,
       min(event_ts) AS first_ts,
       max(event_ts) AS last_ts,
       count(*) AS event_count,
       count(*) FILTER (is_purchase) AS purchases,
       coalesce(sum(msec), 0)::BIGINT AS engagement_msec
FROM {{flat_events}}
WHERE session_key IS NOT NULL
GROUP BY user_pseudo_id, session_id
