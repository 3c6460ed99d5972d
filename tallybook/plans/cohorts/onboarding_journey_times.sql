WITH RECURSIVE steps AS (
    SELECT unnest(range(1, 7))::INT AS step_no,
           unnest(['registration', 'email-verification', 'profile-completion', 'setup-completion', 'trial-start',
                   'first-payment']) AS step
), taken AS (
    SELECT user_id, step_no, epoch_us(event_timestamp) AS micros
    FROM product_events JOIN steps ON event = step
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), reached AS (
    SELECT user_id, date_trunc('month', make_timestamp(min(micros)))::DATE AS cohort_month, 1 AS step_no,
           min(micros) AS micros, NULL::DOUBLE AS waited
    FROM taken WHERE step_no = 1 GROUP BY user_id
    UNION ALL
    SELECT r.user_id, r.cohort_month, t.step_no, min(t.micros), (min(t.micros) - r.micros) / 3600e6
    FROM reached AS r JOIN taken AS t ON t.user_id = r.user_id AND t.step_no = r.step_no + 1 AND t.micros >= r.micros
    GROUP BY r.user_id, r.cohort_month, t.step_no, r.micros
)
SELECT cohort_month,
       step_no,
       step,
       count(user_id) AS users,
       100 * users / nullif(lag(users) OVER cohort, 0) AS step_pct,
       100 * users / first(users) OVER cohort AS overall_pct,
       median(waited) AS median_hours
FROM (SELECT DISTINCT cohort_month, steps.* FROM reached, steps) LEFT JOIN reached USING (cohort_month, step_no)
GROUP BY cohort_month, step_no, step
WINDOW cohort AS (PARTITION BY cohort_month ORDER BY step_no)
