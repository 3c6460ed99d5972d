WITH paused AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_pseudo_id ORDER BY event_ts) AS pause
    FROM {{flat_events}}
    WHERE user_pseudo_id IS NOT NULL AND event_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE) OVER visitor AS begun
    FROM paused
    WINDOW visitor AS (PARTITION BY user_pseudo_id ORDER BY event_ts)
)
SELECT user_pseudo_id,
       begun::INT AS session_no,
       min(event_ts) AS start_ts,
       max(event_ts) AS end_ts,
       count(*) AS event_count,
       count(*) FILTER (is_purchase) AS purchases,
       count(DISTINCT session_id) AS tracker_sessions,
       count(*) FILTER (session_id IS NULL) AS untracked_events
FROM numbered
GROUP BY user_pseudo_id, begun
