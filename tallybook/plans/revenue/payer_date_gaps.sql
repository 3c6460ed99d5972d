SELECT user_id,
       min(payment_date) AS first_date,
       max(payment_date) AS last_date,
       (last_date - first_date)::INT AS total_days,
       (12 * year(age(last_date, first_date)) + month(age(last_date, first_date)))::INT AS whole_months,
       day(age(last_date, first_date))::INT AS leftover_days
FROM game_payments
WHERE user_id IS NOT NULL AND payment_date IS NOT NULL
GROUP BY user_id
