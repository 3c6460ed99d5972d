WITH members AS (SELECT * FROM {{monthly_cohort_index}})
SELECT first_month, month_number, users, cohort_size, round(10000 * users / cohort_size) / 100 AS retention_pct
FROM (SELECT first_month, month_number, count(DISTINCT user_id) AS users FROM members GROUP BY ALL)
JOIN (SELECT first_month, count(DISTINCT user_id) AS cohort_size FROM members GROUP BY ALL) USING (first_month)
