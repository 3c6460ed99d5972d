-- Spans are spelt out day by day here, and joined on the day.
WITH months AS (
    SELECT user_id, date_trunc('month', payment_date)::DATE AS paid, sum(revenue_amount_usd) AS amount
    FROM game_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT user_id, min(paid) AS paid_from, last_day(max(paid)) AS paid_to, sum(amount) AS revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY paid) AS place FROM months)
    GROUP BY user_id, year(paid) * 12 + month(paid) - place
), active AS (
    SELECT *, active_day - lag(active_day) OVER (PARTITION BY user_id ORDER BY active_day) AS pause
    FROM (SELECT DISTINCT user_id, active_day FROM {{dated_activity}})
), engaged AS (
    SELECT user_id, streak, active_day - unnest(range(CASE WHEN pause <= 7 THEN pause ELSE 1 END))::INT AS day
    FROM (SELECT *, count(*) FILTER (pause > 7) OVER (PARTITION BY user_id ORDER BY active_day) AS streak FROM active)
)
SELECT user_id, paid_from, paid_to, revenue,
       count(DISTINCT streak) AS streaks,
       count(streak) AS engaged_days,
       count(*) - engaged_days AS dormant_days
FROM (SELECT *, paid_from + unnest(range(paid_to - paid_from + 1))::INT AS day FROM runs)
LEFT JOIN engaged USING (user_id, day)
GROUP BY user_id, paid_from, paid_to, revenue
