SELECT first(user_pseudo_id ORDER BY ltv DESC, user_pseudo_id) FILTER (ltv IS NOT NULL) AS max_ltv_user,
       max(ltv) AS max_ltv,
       first(user_pseudo_id ORDER BY revenue DESC, user_pseudo_id) FILTER (revenue IS NOT NULL) AS max_revenue_user,
       max(revenue) AS max_revenue,
       count(*) FILTER (ltv > 100) AS above_100,
       count(*) FILTER (ltv < 100) AS below_100
FROM {{flat_events}}
WHERE is_purchase
