WITH lines AS (
    SELECT store_nbr, (tot_sales::VARCHAR::DECIMAL(20, 2) * 100)::BIGINT AS cents
    FROM store_transactions
    WHERE store_nbr IS NOT NULL AND tot_sales IS NOT NULL
    QUALIFY cents * count(*) OVER (PARTITION BY store_nbr) >= sum(cents) OVER (PARTITION BY store_nbr)
)
SELECT store_nbr, unnest([1, 2, 3]) AS place, unnest(max(cents, 3)) / 100 AS amount, count(*) AS qualifying_rows
FROM lines
GROUP BY store_nbr
HAVING qualifying_rows > 3
