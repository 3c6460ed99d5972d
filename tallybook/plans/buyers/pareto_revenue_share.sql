WITH spend AS (
    SELECT count(*) AS buyers,
           round(count(*) / 5)::BIGINT AS cut_position,
           list(usd_cents ORDER BY usd_cents DESC) AS amounts
    FROM {{buyer_totals}}
), cut AS (
    SELECT *, [amount FOR amount IN amounts IF amount >= amounts[cut_position]] AS best FROM spend WHERE buyers >= 3
)
SELECT buyers,
       cut_position,
       list_min(best) / 100 AS cut_revenue,
       len(best) AS top_buyers,
       list_sum(best) / 100 AS top_revenue,
       list_sum(amounts) / 100 AS total_revenue,
       round(10000 * list_sum(best) / nullif(list_sum(amounts), 0)) / 100 AS share_pct
FROM cut
