-- The event log with every field that the other statements use. Amounts also come in whole cents.
SELECT
    user_pseudo_id,
    event_name,
    make_timestamp(event_timestamp) AS event_ts,
    make_timestamp(user_first_touch_timestamp) AS first_touch_ts,
    event_ts::DATE AS event_day,
    event_day - dayofweek(event_day)::INT AS event_week,
    CASE WHEN regexp_full_match(event_date, '[0-9]{8}') AND event_date >= '0001'
         THEN try_strptime(event_date, '%Y%m%d')::DATE END AS shard,
    shard BETWEEN DATE '2020-01-01' AND DATE '2020-12-30' AS in_2020,
    shard BETWEEN DATE '2021-01-01' AND DATE '2021-12-30' AS in_2021,
    [p FOR p IN event_params IF p.key = 'ga_session_id'][1].value.int_value AS session_id,
    CASE WHEN user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
         THEN {'visitor': user_pseudo_id, 'id': session_id} END AS session_key,
    [p FOR p IN event_params IF p.key = 'session_engaged'][1].value AS engaged,
    [p FOR p IN event_params IF p.key = 'engagement_time_msec'][1].value.int_value AS msec,
    [p FOR p IN event_params IF p.key = 'page_location'][1].value.string_value AS address,
    event_name IS NOT DISTINCT FROM 'purchase' AS is_purchase,
    event_value_in_usd AS event_value,
    ecommerce.purchase_revenue AS revenue,
    ecommerce.purchase_revenue_in_usd AS revenue_usd,
    user_ltv.revenue AS ltv,
    (event_value::VARCHAR::DECIMAL(20, 2) * 100)::BIGINT AS value_cents,
    (revenue::VARCHAR::DECIMAL(20, 2) * 100)::BIGINT AS revenue_cents,
    (revenue_usd::VARCHAR::DECIMAL(20, 2) * 100)::BIGINT AS usd_cents,
    (ltv::VARCHAR::DECIMAL(20, 2) * 100)::BIGINT AS ltv_cents,
    geo.country AS country,
    device.category AS device_category,
    traffic_source.source AS source,
    traffic_source.medium AS medium,
    traffic_source.name AS campaign,
    coalesce(len(items), 0)::INT AS item_count,
    items
FROM web_events
