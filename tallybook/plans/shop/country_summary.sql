SELECT country,
       sum(revenue_cents) / 100 AS revenue,
       count(DISTINCT session_key) AS sessions,
       count(*) FILTER (is_purchase) AS purchases
FROM {{flat_events}}
GROUP BY country
