SELECT user_pseudo_id AS user_id, event_ts, shard AS event_date, first_touch_ts, session_id, event_name, event_value,
       revenue, revenue_usd, ltv, country, device_category, source, medium, campaign, item_count
FROM {{flat_events}}
