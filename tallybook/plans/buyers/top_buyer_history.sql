SELECT (row_number() OVER (ORDER BY event_ts DESC, revenue DESC, ltv DESC, session_id DESC))::INT AS place,
       user_pseudo_id, event_ts, session_id, revenue, ltv, items
FROM {{flat_events}}
WHERE is_purchase AND user_pseudo_id = (SELECT user_pseudo_id FROM {{top_buyers_by_revenue}} WHERE place = 1)
QUALIFY place <= 20
