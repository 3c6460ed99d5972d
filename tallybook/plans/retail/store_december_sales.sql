-- What each store with history sold on each day of December 2022, and on that date a year before.
WITH daily AS (
    SELECT store_nbr, sale_date, sum(cents) / 100 AS sales FROM {{lines_in_cents}} GROUP BY ALL
), grid AS (
    SELECT store_nbr, DATE '2022-12-01' + unnest(range(31))::INT AS sale_date
    FROM (SELECT DISTINCT store_nbr FROM daily WHERE sale_date BETWEEN DATE '2021-07-01' AND DATE '2022-11-30')
    WHERE store_nbr IS NOT NULL
)
SELECT grid.*, coalesce(actual.sales, 0) AS actual_sales, coalesce(earlier.sales, 0) AS last_year_sales
FROM grid
LEFT JOIN daily AS actual ON actual.store_nbr = grid.store_nbr AND actual.sale_date = grid.sale_date
LEFT JOIN daily AS earlier ON earlier.store_nbr = grid.store_nbr AND earlier.sale_date = grid.sale_date - 365
