WITH log AS (SELECT *, max(event_day) OVER () - event_day AS days_ago FROM {{flat_events}})
SELECT user_pseudo_id,
       count(value_cents) AS frequency,
       min(days_ago)::INT AS days_since_last,
       max(days_ago)::INT AS days_since_first,
       round(sum(value_cents) / (10 * frequency)) / 10 AS avg_value,
       sum(value_cents) / 100 AS revenue
FROM log
WHERE is_purchase AND user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
HAVING frequency > 1
