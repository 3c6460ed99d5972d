SELECT user_pseudo_id, ltv, (ntile(100) OVER (ORDER BY ltv DESC NULLS LAST, user_pseudo_id))::INT AS tile
FROM {{buyer_totals}}
