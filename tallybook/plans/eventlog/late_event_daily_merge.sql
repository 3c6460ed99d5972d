SELECT event_day,
       event_name,
       count(*) AS event_count,
       count(*) FILTER (shard > event_day) AS late_events,
       coalesce(sum(revenue_cents), 0) / 100 AS revenue,
       max(shard) AS last_shard
FROM {{flat_events}}
WHERE event_ts IS NOT NULL AND shard IS NOT NULL
GROUP BY event_day, event_name
