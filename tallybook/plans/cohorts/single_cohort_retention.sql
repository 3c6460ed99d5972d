WITH activity AS (
    SELECT * FROM {{dated_activity}}
), cohort AS (
    SELECT DISTINCT user_id FROM activity WHERE active_month = DATE '2022-03-01' AND user_id IS NOT NULL
), months AS (
    SELECT active_month, count(DISTINCT user_id) AS users, (SELECT count(*) FROM cohort) AS cohort_size
    FROM activity SEMI JOIN cohort USING (user_id)
    GROUP BY active_month
)
SELECT active_month,
       users,
       round(100 * users / cohort_size) / 100 AS retention_rate,
       printf('%.2f%%', 100 * retention_rate) AS retention_text
FROM months
