UNPIVOT (
    SELECT count(event_value) AS "event_value_in_usd",
           count(revenue) AS "ecommerce.purchase_revenue",
           count(revenue) FILTER (is_purchase) AS "ecommerce.purchase_revenue_event_purchase",
           count(DISTINCT (ltv, session_id)) FILTER (ltv <> 0 AND session_id IS NOT NULL) AS "user_ltv.revenue"
    FROM {{flat_events}}
) ON COLUMNS(*) INTO NAME method VALUE purchase_count
