-- Product events that have a time, with their UTC day and month.
SELECT user_id,
       event,
       make_timestamp(epoch_us(event_timestamp))::DATE AS active_day,
       date_trunc('month', active_day)::DATE AS active_month
FROM product_events
WHERE event_timestamp IS NOT NULL
