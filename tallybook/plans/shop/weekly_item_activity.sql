SELECT event_week AS week_start,
       sum(if(user_pseudo_id IS NULL, 0, item_count))::BIGINT AS item_row_users,
       sum(if(is_purchase, item_count, 0))::BIGINT AS item_row_purchases,
       sum(revenue_cents * item_count) / 100 AS item_row_revenue,
       count(DISTINCT user_pseudo_id) AS users,
       count(*) FILTER (is_purchase) AS purchases,
       sum(revenue_cents) / 100 AS revenue,
       sum(list_sum([item.quantity FOR item IN items]))::BIGINT AS quantity
FROM {{flat_events}}
WHERE event_ts IS NOT NULL AND item_count > 0
GROUP BY event_week
