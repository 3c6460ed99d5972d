WITH lags AS (
    SELECT user_pseudo_id, min((epoch_us(event_ts) - epoch_us(first_touch_ts)) // 86400000000) AS lag_days
    FROM {{flat_events}}
    WHERE is_purchase AND user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id
    HAVING lag_days IS NOT NULL
)
SELECT *, (SELECT round(sum(lag_days) / count(*))::BIGINT FROM lags) AS avg_lag_days
FROM lags
