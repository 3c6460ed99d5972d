SELECT user_id,
       active_month,
       min(active_month) OVER (PARTITION BY user_id) AS first_month,
       date_diff('month', first_month, active_month)::INT AS month_number,
       ((active_month - first_month) // 30)::INT AS thirty_day_number
FROM {{dated_activity}} SEMI JOIN game_paid_users USING (user_id)
