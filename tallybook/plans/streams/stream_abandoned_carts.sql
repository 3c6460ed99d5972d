WITH listed AS (
    SELECT DISTINCT user_pseudo_id, event_name, event_ts, unnest(items).item_name AS item_name
    FROM {{flat_events}}
    WHERE user_pseudo_id IS NOT NULL AND shard - event_day BETWEEN 0 AND 2
)
SELECT cart.user_pseudo_id, cart.event_ts AS cart_ts, cart.item_name, min(bought.event_ts) AS purchase_ts,
       purchase_ts IS NULL AS abandoned
FROM listed AS cart
LEFT JOIN (FROM listed WHERE event_name = 'purchase') AS bought
       ON bought.user_pseudo_id = cart.user_pseudo_id AND bought.item_name = cart.item_name
      AND bought.event_ts BETWEEN cart.event_ts AND cart.event_ts + INTERVAL 24 HOUR
WHERE cart.event_name = 'add_to_cart' AND cart.item_name IS NOT NULL
GROUP BY 1, 2, 3
