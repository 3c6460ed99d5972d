WITH details AS (
    SELECT user_pseudo_id, event_day AS purchase_date, strftime(event_ts, '%H:%M:%S.%f') AS purchase_time,
           first_touch_ts::DATE AS first_touch_date, session_id, device_category, country, ltv, revenue, campaign,
           source
    FROM {{flat_events}}
    WHERE is_purchase AND user_pseudo_id IS NOT NULL AND ltv <> 0
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_pseudo_id
        ORDER BY purchase_date, purchase_time, first_touch_date, session_id, device_category, country, ltv, revenue,
                 campaign, source
    ) AS entry_no
    FROM details
)
SELECT user_pseudo_id,
       (entry_no - 1) // 1000 + 1 AS page,
       list(struct_pack(entry_no, purchase_date, purchase_time, first_touch_date, session_id, device_category, country,
                        ltv, revenue, campaign, source) ORDER BY entry_no) AS purchases
FROM numbered
GROUP BY ALL
