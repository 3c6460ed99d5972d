SELECT sale_date, count(*) AS line_count, sum(cents) / 100 AS total_sales
FROM {{lines_in_cents}}
WHERE sale_date IS NOT NULL
GROUP BY sale_date
