WITH paid AS (
    SELECT user_id, date_trunc('month', payment_date)::DATE AS revenue_month, sum(revenue_amount_usd) AS amount
    FROM game_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM paid AS later
        WHERE later.user_id = paid.user_id AND later.revenue_month = paid.revenue_month + INTERVAL 1 MONTH
    ) AS churns
    FROM paid
), profiles AS (
    SELECT DISTINCT ON (user_id) * FROM game_paid_users ORDER BY language, has_older_device_model
)
SELECT revenue_month, language, has_older_device_model,
       count(*) AS payers,
       sum(amount) AS mrr,
       mrr::DOUBLE / payers AS arppu,
       count(*) FILTER (churns) AS churning_payers,
       sum(if(churns, amount, 0)) AS churning_mrr,
       100 * churning_payers / payers AS churn_pct
FROM judged LEFT JOIN profiles USING (user_id)
GROUP BY revenue_month, language, has_older_device_model
