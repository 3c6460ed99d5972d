SELECT (row_number() OVER (ORDER BY purchases DESC, user_pseudo_id))::INT AS place, user_pseudo_id, revenue, purchases
FROM {{buyer_totals}}
QUALIFY place <= 20
