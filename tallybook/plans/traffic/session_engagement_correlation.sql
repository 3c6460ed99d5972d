WITH sessions AS (
    SELECT user_pseudo_id,
           session_id,
           nullif(count(coalesce(engaged.string_value, engaged.int_value::VARCHAR)), 0) AS engaged_events,
           coalesce(bool_or(engaged.string_value = '1' OR engaged.int_value = 1), false) AS was_engaged,
           sum(msec)::BIGINT AS engagement_msec,
           count(*) FILTER (is_purchase) AS purchases
    FROM {{flat_events}}
    WHERE session_key IS NOT NULL
    GROUP BY user_pseudo_id, session_id
)
SELECT *,
       (SELECT round(nullif(corr(engaged_events, purchases), 'NaN'), 3) FROM sessions) AS events_corr,
       (SELECT round(nullif(corr(engagement_msec, purchases), 'NaN'), 4) FROM sessions) AS time_corr,
       (SELECT round(nullif(corr(was_engaged::INT, sign(purchases)), 'NaN'), 3) FROM sessions) AS flag_corr
FROM sessions
