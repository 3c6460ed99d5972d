WITH used AS (
    SELECT * FROM {{lines_in_cents}} WHERE prod_qty IS NOT NULL AND tot_sales IS NOT NULL
), drivers AS (
    SELECT dimension,
           member,
           count(DISTINCT lylty_card_nbr) AS customers,
           sum(prod_qty)::BIGINT AS units,
           sum(cents) / 100 AS total_sales,
           count(*) / customers AS lines_per_customer,
           units / count(*) AS units_per_line,
           total_sales / nullif(units, 0) AS price_per_unit
    FROM (SELECT *,
                 unnest(['tier', 'lifestage', 'product', 'store', 'chain']) AS dimension,
                 unnest([premium_customer, lifestage, prod_name, store_nbr::VARCHAR, '']) AS member
          FROM used)
    WHERE member IS NOT NULL
    GROUP BY dimension, member
)
SELECT own.*,
       own.lines_per_customer / chain.lines_per_customer AS frequency_index,
       own.units_per_line / nullif(chain.units_per_line, 0) AS quantity_index,
       own.price_per_unit / nullif(chain.price_per_unit, 0) AS price_index
FROM drivers AS own, drivers AS chain
WHERE own.dimension <> 'chain' AND chain.dimension = 'chain'
