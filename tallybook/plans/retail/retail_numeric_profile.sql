-- The deviation is taken of distances from the minimum, which loses no digits on long card numbers.
WITH cells AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (prod_name))::DOUBLE FROM store_transactions)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name,
       count(cell) AS value_count,
       avg(cell) AS mean,
       stddev_samp(distance) AS std_dev,
       min(cell) AS minimum,
       quantile_cont(cell, 0.25) AS q1,
       quantile_cont(cell, 0.5) AS median,
       quantile_cont(cell, 0.75) AS q3,
       max(cell) AS maximum
FROM (SELECT unnest(['date_serial', 'store_nbr', 'lylty_card_nbr', 'prod_qty', 'tot_sales']) AS column_name)
LEFT JOIN (SELECT *, cell - min(cell) OVER (PARTITION BY column_name) AS distance FROM cells) USING (column_name)
GROUP BY column_name
