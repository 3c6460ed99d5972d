-- One row per known visitor with a purchase.
SELECT user_pseudo_id,
       count(*) AS purchases,
       sum(revenue_cents) / 100 AS revenue,
       coalesce(sum(usd_cents), 0) AS usd_cents,
       max(ltv) AS ltv,
       max(ltv_cents) AS ltv_cents
FROM {{flat_events}}
WHERE is_purchase AND user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
