WITH kinds AS (
    SELECT user_type, count(DISTINCT user_pseudo_id) AS users, count(event_name) AS named_events
    FROM (VALUES ('customers', true), ('non customers', false)) AS labels (user_type, has_spent)
    LEFT JOIN {{flat_events}} ON has_spent = (ltv <> 0)
    GROUP BY user_type
)
SELECT user_type,
       users,
       round(named_events / nullif(users, 0)) AS events_per_user,
       CASE user_type WHEN 'customers'
            THEN round(10000 * users / (SELECT nullif(users, 0) FROM kinds WHERE user_type = 'non customers')) / 100
       END AS customers_per_100,
       (SELECT round(10000 * min(users) / nullif(max(users), 0)) / 100 FROM kinds) AS smaller_per_100
FROM kinds
