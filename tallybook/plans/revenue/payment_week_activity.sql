WITH near AS (
    SELECT user_id, payment_date, event_timestamp,
           make_timestamp(epoch_us(event_timestamp))::DATE - payment_date AS days_later
    FROM (SELECT DISTINCT user_id, payment_date FROM game_payments) JOIN product_events USING (user_id)
    WHERE days_later BETWEEN -7 AND 7
), weeks AS (
    SELECT user_id, payment_date,
           count(*) FILTER (days_later < 0) AS earlier,
           count(*) FILTER (days_later > 0) AS later,
           count(DISTINCT days_later) FILTER (days_later > 0) AS active_days,
           min(event_timestamp) FILTER (days_later > 0) AS first_after_ts,
           max(event_timestamp) FILTER (days_later > 0) AS last_after_ts
    FROM near GROUP BY ALL
)
SELECT user_id, game_name, payment_date, revenue_amount_usd,
       coalesce(earlier, 0) AS events_before,
       coalesce(later, 0) AS events_after,
       coalesce(active_days, 0)::INT AS active_days_after,
       first_after_ts, last_after_ts
FROM game_payments LEFT JOIN weeks USING (user_id, payment_date)
