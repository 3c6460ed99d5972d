WITH visits AS (
    SELECT user_pseudo_id,
           is_purchase,
           bool_or(is_purchase) OVER (PARTITION BY user_pseudo_id) AS ever_buys,
           unnest(['country', 'device']) AS dimension,
           unnest([country, device_category]) AS segment
    FROM {{flat_events}}
    WHERE user_pseudo_id IS NOT NULL
), segments AS (
    SELECT dimension,
           segment,
           count(DISTINCT user_pseudo_id) FILTER (is_purchase) AS buyers,
           count(DISTINCT user_pseudo_id) FILTER (NOT ever_buys) AS non_buyers
    FROM visits
    GROUP BY dimension, segment
)
SELECT *,
       round(10000 * buyers / sum(buyers) OVER (PARTITION BY dimension)) / 100 AS buyer_share_pct,
       round(10000 * non_buyers / sum(non_buyers) OVER (PARTITION BY dimension)) / 100 AS non_buyer_share_pct,
       round(10000 * buyers / nullif(non_buyers, 0)) / 100 AS buyers_per_100_non_buyers
FROM segments
QUALIFY segment IS NOT NULL AND buyers > 0 AND non_buyers > 0
