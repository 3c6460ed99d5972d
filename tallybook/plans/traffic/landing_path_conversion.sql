WITH paths AS (
    SELECT *,
           CASE WHEN regexp_matches(address, '^https?://[^/?#]+')
                THEN coalesce(nullif(regexp_extract(address, '^https?://[^/?#]+([^?#]*)', 1), ''), '/') END AS path,
           bool_or(is_purchase) OVER (PARTITION BY session_key) AS bought
    FROM {{flat_events}}
    WHERE session_key IS NOT NULL
), landings AS (
    SELECT DISTINCT ON (session_key) *
    FROM paths
    WHERE event_name = 'session_start'
    ORDER BY event_ts, path, device_category
)
SELECT path,
       device_category,
       count(*) AS sessions,
       count(*) FILTER (bought) AS buying_sessions,
       round(10000 * buying_sessions / sessions) / 100 AS conversion_pct
FROM landings
GROUP BY path, device_category
