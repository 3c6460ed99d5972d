WITH held AS MATERIALIZED (
    SELECT DISTINCT basket, name
    FROM (SELECT basket, unnest(items).item_name AS name
          FROM (SELECT row_number() OVER () AS basket, items FROM web_events WHERE event_name = 'purchase'))
    WHERE name IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS baskets FROM held
)
SELECT a.name AS item_a,
       b.name AS item_b,
       count(*) AS together,
       a.baskets AS baskets_a,
       b.baskets AS baskets_b,
       together / baskets_a AS a_to_b,
       together / baskets_b AS b_to_a,
       together * (SELECT count(DISTINCT basket) FROM held) / (baskets_a * baskets_b) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.name < b.name
GROUP BY a.name, b.name, a.baskets, b.baskets
