SELECT event_day,
       user_pseudo_id,
       count(*) AS event_count,
       list({'event_ts': event_ts, 'event_name': event_name} ORDER BY event_ts, event_name NULLS LAST) AS event_list
FROM {{flat_events}}
WHERE user_pseudo_id IS NOT NULL AND event_ts IS NOT NULL AND shard BETWEEN DATE '2021-01-01' AND DATE '2021-01-05'
GROUP BY event_day, user_pseudo_id
