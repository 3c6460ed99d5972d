SELECT event_ts, user_pseudo_id, shard AS event_date, session_id, event_name, country, device_category, source, medium,
       campaign
FROM {{flat_events}}
WHERE in_2021
  AND event_name IN ('session_start', 'view_item', 'add_to_cart', 'add_shipping_info', 'add_payment_info', 'purchase')
