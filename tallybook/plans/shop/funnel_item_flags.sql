SELECT user_pseudo_id,
       unnest(items).item_name AS item_name,
       event_name,
       (event_name = 'select_item')::INT AS select_item,
       (event_name = 'view_item')::INT AS view_item,
       (event_name = 'add_to_cart')::INT AS add_to_cart,
       is_purchase::INT AS purchase
FROM {{flat_events}}
WHERE in_2020 AND select_item + view_item + add_to_cart + purchase = 1
