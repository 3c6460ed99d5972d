SELECT sum(revenue_cents) / 100 AS revenue, count(*) AS purchases, round(sum(revenue_cents) / count(*)) / 100 AS aov
FROM {{flat_events}}
WHERE is_purchase
