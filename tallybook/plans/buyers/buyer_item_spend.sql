WITH spend AS (
    SELECT user_pseudo_id,
           sum(list_sum([item.quantity FOR item IN items]))::BIGINT AS quantity,
           sum(list_sum([item.quantity * item.price::VARCHAR::DECIMAL(18, 2) FOR item IN items])) AS worth,
           sum(revenue_cents) / 100 AS revenue,
           sum(revenue_cents * item_count) / 100 AS item_row_revenue
    FROM {{flat_events}}
    WHERE is_purchase AND user_pseudo_id IS NOT NULL AND item_count > 0
    GROUP BY user_pseudo_id
)
SELECT user_pseudo_id, quantity, worth::DOUBLE AS item_value, revenue, item_row_revenue,
       100 * worth::DOUBLE / nullif(sum(worth) OVER (), 0) AS share_pct
FROM spend
