SELECT count(*) AS buyers,
       sum(ltv_cents) FILTER (tile <= 20) / 100 AS top_20_sum,
       sum(ltv_cents) FILTER (tile > 20) / 100 AS rest_sum,
       avg(ltv_cents) / 100 AS mean_ltv,
       avg(ltv_cents) FILTER (tile = 50) / 100 AS tile_50_mean,
       list(ltv_cents ORDER BY ltv_cents NULLS FIRST)[(count(*) + 1) // 2] / 100 AS median_ltv
FROM (SELECT ltv_cents, ntile(100) OVER (ORDER BY ltv_cents DESC NULLS LAST) AS tile FROM {{buyer_totals}})
