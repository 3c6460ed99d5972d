-- Each visitor's channels up to their first purchase, with runs of one channel collapsed.
WITH visitors AS (
    SELECT user_pseudo_id,
           min(event_ts) FILTER (is_purchase) AS first_purchase,
           list({'at': event_ts, 'channel': coalesce(medium, '(unknown)')})
               FILTER (event_name = 'session_start') AS starts
    FROM {{flat_events}}
    WHERE user_pseudo_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY user_pseudo_id
), touched AS (
    SELECT *, [s.channel FOR s IN list_sort(starts) IF first_purchase IS NULL OR s."at" <= first_purchase] AS touches
    FROM visitors
)
SELECT first_purchase IS NOT NULL AS bought,
       list_filter(touches, lambda channel, n: n = 1 OR channel <> touches[n - 1]) AS channels
FROM touched
