WITH latest AS (
    SELECT user_id, payment_date, event AS last_event, event_timestamp AS last_event_ts,
           epoch_us(payment_date::TIMESTAMP) - epoch_us(event_timestamp) AS micros_before
    FROM (SELECT DISTINCT user_id, payment_date FROM game_payments) JOIN product_events USING (user_id)
    WHERE micros_before BETWEEN 1 AND 720 * 3600000000
    QUALIFY row_number() OVER (PARTITION BY user_id, payment_date ORDER BY micros_before, event NULLS LAST) = 1
)
SELECT user_id, game_name, payment_date, revenue_amount_usd, last_event, last_event_ts,
       micros_before / 3600e6 AS hours_before
FROM game_payments LEFT JOIN latest USING (user_id, payment_date)
