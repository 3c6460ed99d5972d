SELECT row_number() OVER (
           ORDER BY (revenue_amount_usd > 0) IS NOT TRUE, payment_date, user_id, game_name, revenue_amount_usd
       ) AS payment_id,
       *
FROM game_payments
