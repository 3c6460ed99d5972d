WITH daily AS (
    SELECT user_id, active_day AS post_date, count(*) AS posts
    FROM {{dated_activity}}
    WHERE event = 'post' AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       round(avg(100 * posts) OVER (history ROWS 2 PRECEDING)) / 100 AS mean_3_rows,
       round(avg(100 * posts) OVER (history RANGE INTERVAL 2 DAYS PRECEDING)) / 100 AS mean_3_days
FROM daily
WINDOW history AS (PARTITION BY user_id ORDER BY post_date)
