WITH pages AS (
    SELECT *, nullif(regexp_extract(address, '/([a-zA-Z0-9_-]+)/?$', 1), '') AS page,
           count(*) FILTER (is_purchase) OVER (PARTITION BY session_key) AS session_purchases
    FROM {{flat_events}}
    WHERE in_2020 AND session_key IS NOT NULL
), landings AS (
    SELECT DISTINCT ON (session_key) * FROM pages WHERE event_name = 'session_start' ORDER BY event_ts, page
)
SELECT page,
       count(*) AS sessions,
       sum(session_purchases)::BIGINT AS purchases,
       round(10000 * purchases / sessions) / 100 AS conversion_pct
FROM landings
GROUP BY page
