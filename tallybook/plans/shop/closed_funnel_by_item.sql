WITH flags AS (
    SELECT * FROM {{funnel_item_flags}} WHERE user_pseudo_id IS NOT NULL
), progress AS (
    SELECT if(grouping(item_name) = 1, 'all', 'item') AS scope,
           item_name,
           max(select_item) * (1 + max(view_item) * (1 + max(add_to_cart) * (1 + max(purchase)))) AS depth
    FROM flags
    GROUP BY user_pseudo_id, ROLLUP (item_name)
    UNION ALL
    SELECT 'all', NULL, 0
)
SELECT scope,
       item_name,
       count(*) FILTER (depth >= 1) AS selected,
       count(*) FILTER (depth >= 2) AS viewed,
       count(*) FILTER (depth >= 3) AS carted,
       count(*) FILTER (depth >= 4) AS purchased
FROM progress
WHERE scope = 'all' OR item_name IS NOT NULL
GROUP BY scope, item_name
