-- Each month of a subscription is set beside the calendar month before it; either may be unpaid.
WITH paid AS (
    SELECT user_id, game_name, date_trunc('month', payment_date)::DATE AS revenue_month,
           sum(revenue_amount_usd) AS amount
    FROM game_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT user_id, game_name, revenue_month, max(closing) AS closing, max(opening) AS opening,
           revenue_month = min(revenue_month) OVER (PARTITION BY user_id, game_name) AS is_first
    FROM (
        SELECT user_id, game_name, revenue_month, amount AS closing, NULL AS opening FROM paid
        UNION ALL
        SELECT user_id, game_name, (revenue_month + INTERVAL 1 MONTH)::DATE, NULL, amount FROM paid
    )
    GROUP BY user_id, game_name, revenue_month
), classified AS (
    SELECT revenue_month, user_id, game_name,
           closing AS "MRR",
           if(is_first, closing, NULL) AS "New MRR",
           if(opening IS NULL AND NOT is_first, closing, NULL) AS "back_from_churn_revenue",
           if(closing > opening, closing - opening, NULL) AS "Expansion MRR",
           if(closing < opening, closing - opening, NULL) AS "Contraction MRR",
           if(closing IS NULL, -opening, NULL) AS "Churned revenue"
    FROM paired
)
SELECT * REPLACE (amount::DECIMAL(28, 2) AS amount)
FROM (UNPIVOT classified ON COLUMNS(* EXCLUDE (revenue_month, user_id, game_name)) INTO NAME revenue_type VALUE amount)
