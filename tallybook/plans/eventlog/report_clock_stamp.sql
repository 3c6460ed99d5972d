SELECT user_pseudo_id,
       event_name,
       event_ts,
       timezone('America/Chicago', timezone('UTC', event_ts)) AS local_ts,
       max(event_day) OVER () AS report_date,
       max(event_day) OVER () - 1 AS previous_date,
       timezone('America/Chicago', timezone('UTC', max(event_ts) OVER ())) AS report_local_ts
FROM {{flat_events}}
