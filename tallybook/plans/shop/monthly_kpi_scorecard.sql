-- Rates are kept as whole hundredths until the end, so that rounding is exact.
WITH dated AS (
    SELECT *,
           strftime(event_day, '%Y-%m-01') AS period,
           count(event_value) FILTER (is_purchase) OVER (PARTITION BY period, user_pseudo_id) AS own_purchases
    FROM {{flat_events}}
    WHERE event_ts IS NOT NULL
), months AS (
    SELECT period,
           sum(value_cents) FILTER (is_purchase) AS cents,
           count(*) FILTER (event_name = 'session_start') AS session_starts,
           count(*) FILTER (event_name = 'view_item') AS item_views,
           count(*) FILTER (event_name = 'add_to_cart') AS cart_adds,
           count(*) FILTER (is_purchase) AS purchases,
           round(10000 * purchases / nullif(session_starts, 0)) AS converted,
           round(cents / (100 * count(value_cents) FILTER (is_purchase))) AS aov,
           round(10000 * count(DISTINCT user_pseudo_id) FILTER (own_purchases > 1)
                 / nullif(count(DISTINCT user_pseudo_id) FILTER (is_purchase), 0)) AS repeated,
           round(10000 * (cart_adds - purchases) / nullif(cart_adds, 0)) AS abandoned,
           round(sum(ltv_cents) FILTER (is_purchase) / count(ltv_cents) FILTER (is_purchase)) AS mean_ltv
    FROM dated
    GROUP BY period
    HAVING purchases > 0
)
SELECT period, cents / 100 AS revenue, session_starts, item_views, cart_adds, purchases,
       converted / 100 AS conversion_pct, aov, repeated / 100 AS repeat_pct, abandoned / 100 AS abandonment_pct,
       mean_ltv / 100 AS avg_ltv
FROM months
UNION ALL
SELECT 'total', sum(cents) / 100, sum(session_starts)::BIGINT, sum(item_views)::BIGINT, sum(cart_adds)::BIGINT,
       sum(purchases)::BIGINT, round(avg(converted)) / 100, avg(aov), round(avg(repeated)) / 100,
       round(avg(abandoned)) / 100, round(avg(mean_ltv)) / 100
FROM months
HAVING count(*) > 0
