-- The figures on either side of a buyer's forecast: their purchases up to 2020's end, and those of January 2021.
SELECT user_pseudo_id,
       count(*) FILTER (days_ago >= 0) AS frequency,
       sum(value_cents) FILTER (days_ago >= 0) / 100 AS past_revenue,
       max(days_ago)::INT AS tenure_days,
       (min(days_ago) FILTER (days_ago >= 0))::INT AS recency_days,
       count(*) FILTER (days_ago BETWEEN -31 AND -1) AS actual_purchases,
       coalesce(sum(value_cents) FILTER (days_ago BETWEEN -31 AND -1), 0) / 100 AS actual_revenue
FROM (SELECT *, DATE '2020-12-31' - event_day AS days_ago FROM {{flat_events}})
WHERE is_purchase AND user_pseudo_id IS NOT NULL AND value_cents IS NOT NULL
GROUP BY user_pseudo_id
HAVING frequency > 0
