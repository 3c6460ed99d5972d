WITH products AS (
    SELECT prod_name, count(prod_qty) AS line_count, sum(cents) / 100 AS total_sales
    FROM {{lines_in_cents}}
    WHERE prod_name IS NOT NULL
    GROUP BY prod_name
), lists AS (
    SELECT 'most_lines' AS ranking, row_number() OVER (ORDER BY line_count DESC, prod_name) AS place, * FROM products
    UNION ALL
    SELECT 'top_sales', row_number() OVER (ORDER BY total_sales DESC, prod_name), * FROM products
    UNION ALL
    SELECT 'bottom_sales', row_number() OVER (ORDER BY total_sales, prod_name), * FROM products
)
SELECT * REPLACE (place::INT AS place) FROM lists WHERE place <= 15
