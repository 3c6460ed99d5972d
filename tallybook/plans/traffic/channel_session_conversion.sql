WITH events AS (
    SELECT * FROM {{flat_events}} WHERE session_key IS NOT NULL
), starts AS (
    SELECT DISTINCT ON (session_key) *
    FROM events
    WHERE event_name = 'session_start'
    ORDER BY event_ts, source, medium, campaign
), happenings AS (
    SELECT session_key, list(DISTINCT event_name) AS names FROM events GROUP BY session_key
)
SELECT event_day, source, medium, campaign,
       count(*) AS sessions,
       count(*) FILTER (list_contains(names, 'add_to_cart')) AS cart_sessions,
       count(*) FILTER (list_contains(names, 'add_payment_info')) AS checkout_sessions,
       count(*) FILTER (list_contains(names, 'purchase')) AS purchase_sessions,
       round(10000 * cart_sessions / sessions) / 100 AS cart_pct,
       round(10000 * checkout_sessions / sessions) / 100 AS checkout_pct,
       round(10000 * purchase_sessions / sessions) / 100 AS purchase_pct
FROM starts JOIN happenings USING (session_key)
GROUP BY event_day, source, medium, campaign
