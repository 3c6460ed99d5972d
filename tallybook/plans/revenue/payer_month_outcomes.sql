-- Everything in the churn report but the learned risk.
WITH months AS (
    SELECT user_id, date_trunc('month', payment_date)::DATE AS revenue_month,
           sum(revenue_amount_usd)::DECIMAL(28, 2) AS amount
    FROM game_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
    GROUP BY ALL
)
SELECT own.*,
       (row_number() OVER (PARTITION BY own.user_id ORDER BY own.revenue_month))::INT AS paid_months,
       CASE WHEN own.revenue_month < max(own.revenue_month) OVER () THEN later.user_id IS NULL END AS churned,
       if(own.revenue_month < DATE '2022-10-01', 'train', 'test') AS fold
FROM months AS own
LEFT JOIN months AS later ON later.user_id = own.user_id AND later.revenue_month = own.revenue_month + INTERVAL 1 MONTH
