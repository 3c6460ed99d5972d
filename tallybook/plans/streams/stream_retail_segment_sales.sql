SELECT lifestage, premium_customer, count(*) AS line_count, sum(cents) / 100 AS total_sales
FROM {{lines_in_cents}}
WHERE lifestage IS NOT NULL AND premium_customer IS NOT NULL
GROUP BY lifestage, premium_customer
