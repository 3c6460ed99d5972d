-- The figures from which buyers' segments are learned.
SELECT user_pseudo_id,
       ((SELECT max(event_day) FROM {{flat_events}}) - max(event_day))::INT AS recency_days,
       count(*) AS frequency,
       coalesce(sum(usd_cents), 0) / 100 AS revenue
FROM {{flat_events}}
WHERE is_purchase AND user_pseudo_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY user_pseudo_id
