WITH lifetimes AS (
    SELECT min(event_week) AS first_week, (max(event_week) - first_week) // 7 AS weeks, sum(revenue_cents) AS cents
    FROM {{flat_events}}
    WHERE is_purchase AND user_pseudo_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY user_pseudo_id
)
SELECT first_week,
       count(*) AS buyers,
       avg(weeks) AS lifetime_weeks,
       sum(cents) / 100 / buyers AS arppu,
       round(sum(weeks) * sum(cents) / (buyers * buyers)) / 100 AS ltv
FROM lifetimes
GROUP BY first_week
