SELECT medium, campaign, source, count(DISTINCT user_pseudo_id) AS buyers
FROM {{flat_events}}
WHERE in_2020 AND is_purchase
GROUP BY ALL
