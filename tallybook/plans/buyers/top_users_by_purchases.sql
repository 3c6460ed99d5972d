SELECT (row_number() OVER (ORDER BY purchases DESC, user_pseudo_id))::INT AS place, *
FROM (
    SELECT user_pseudo_id, count(*) FILTER (event_name = 'purchase') AS purchases
    FROM web_events
    WHERE user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id
)
QUALIFY place <= 20
