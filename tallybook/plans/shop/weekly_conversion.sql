SELECT event_week AS week_start,
       count(DISTINCT session_key) AS sessions,
       count(*) FILTER (is_purchase) AS purchases,
       round(1000 * purchases / nullif(sessions, 0)) / 10 AS conversion_pct
FROM {{flat_events}}
WHERE event_ts IS NOT NULL
GROUP BY event_week
