WITH log AS (
    SELECT *, shard BETWEEN DATE '2020-12-15' AND DATE '2021-01-15' AS in_season FROM {{flat_events}}
), item AS (
    SELECT name FROM (SELECT unnest(items).item_name AS name FROM log WHERE is_purchase)
    WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, name LIMIT 1
), buyer AS (
    SELECT user_pseudo_id FROM log WHERE is_purchase AND user_pseudo_id IS NOT NULL
    GROUP BY ALL ORDER BY count(*) DESC, user_pseudo_id LIMIT 1 OFFSET 1
), visitors AS (
    SELECT list(DISTINCT event_name) AS taken
    FROM (SELECT user_pseudo_id, event_name, unnest(items).item_name AS name FROM log WHERE in_season)
    WHERE user_pseudo_id IS NOT NULL AND name = (FROM item)
    GROUP BY user_pseudo_id
), steps AS (
    SELECT ['select_item', 'view_item', 'add_to_cart', 'purchase'][:depth] AS needed FROM range(1, 5) AS depths(depth)
), activity AS (
    SELECT DISTINCT user_id, strftime(make_timestamp(epoch_us(event_timestamp)), '%Y-%m') AS active_month
    FROM product_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT 'buyers_by_channel' AS report, medium AS label, campaign, source, count(DISTINCT user_pseudo_id) AS figure
FROM log WHERE in_season AND is_purchase GROUP BY ALL
UNION ALL
SELECT 'closed_funnel_by_item', needed[-1], NULL, NULL,
       (SELECT count(*) FROM visitors WHERE list_has_all(taken, needed))
FROM steps
UNION ALL
(SELECT 'top_buyer_history', (row_number() OVER (ORDER BY event_ts DESC NULLS LAST))::VARCHAR AS place,
        NULL, NULL, epoch_us(event_ts)
 FROM log WHERE is_purchase AND user_pseudo_id = (FROM buyer) QUALIFY place::INT <= 20)
UNION ALL
SELECT 'single_cohort_retention', active_month, NULL, NULL, count(*)
FROM activity WHERE user_id IN (SELECT user_id FROM activity WHERE active_month = '2022-06') GROUP BY active_month
