WITH open_days AS (
    SELECT sale_date, sum(cents) AS cents, sale_date - lag(sale_date) OVER (ORDER BY sale_date) - 1 AS closed_before
    FROM {{lines_in_cents}}
    WHERE sale_date IS NOT NULL
    GROUP BY sale_date
), days AS (
    SELECT sale_date, cents FROM open_days
    UNION ALL
    SELECT sale_date - unnest(generate_series(1, closed_before))::INT, 0 FROM open_days WHERE closed_before <= 7
)
SELECT sale_date,
       cents / 100 AS total_sales,
       avg(cents) OVER (
           ORDER BY sale_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
       ) / 100 AS baseline,
       total_sales / nullif(baseline, 0) AS ratio
FROM days
