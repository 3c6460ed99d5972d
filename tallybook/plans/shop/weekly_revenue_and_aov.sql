SELECT event_week AS week_start,
       sum(revenue_cents) / 100 AS revenue,
       count(*) FILTER (is_purchase) AS purchases,
       round(sum(revenue_cents) / nullif(purchases, 0)) / 100 AS week_aov,
       (SELECT aov FROM {{average_order_value}}) AS overall_aov
FROM {{flat_events}}
WHERE event_ts IS NOT NULL
GROUP BY event_week
