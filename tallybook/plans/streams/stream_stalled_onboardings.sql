WITH used AS (
    SELECT user_id, event, make_timestamp(epoch_us(event_timestamp)) AS ts,
           list_position(['registration', 'email-verification', 'profile-completion', 'setup-completion', 'trial-start',
                          'first-payment'], event) AS step_no
    FROM product_events
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), reached AS (
    SELECT user_id, event, step_no, min(ts) AS ts FROM used WHERE step_no > 0 GROUP BY ALL
), waits AS (
    SELECT DISTINCT user_id, ts AS stalled_since, ts + INTERVAL 72 HOUR AS deadline FROM reached
)
SELECT user_id, stalled_since, deadline, count(*)::INT AS steps_done, arg_max(event, step_no) AS furthest_step
FROM waits JOIN reached USING (user_id)
WHERE ts <= deadline AND deadline < (SELECT max(ts) FROM used)
GROUP BY user_id, stalled_since, deadline
HAVING max(ts) = stalled_since AND max(step_no) < 6
