SELECT event_day, source, medium, campaign,
       count(DISTINCT session_key) AS sessions,
       count(DISTINCT user_pseudo_id) AS users,
       count(*) FILTER (event_name = 'add_to_cart') AS cart_adds,
       count(*) FILTER (event_name = 'add_payment_info') AS checkouts,
       count(*) FILTER (is_purchase) AS purchases,
       round(10000 * cart_adds / nullif(users, 0)) / 100 AS cart_pct,
       round(10000 * checkouts / nullif(users, 0)) / 100 AS checkout_pct,
       round(10000 * purchases / nullif(users, 0)) / 100 AS purchase_pct
FROM {{flat_events}}
WHERE in_2021
GROUP BY event_day, source, medium, campaign
