SELECT dimension, segment, count(*) AS line_count, sum(cents) / 100 AS total_sales
FROM (
    SELECT unnest(['tier', 'lifestage']) AS dimension, unnest([premium_customer, lifestage]) AS segment, cents
    FROM {{lines_in_cents}}
)
WHERE segment IS NOT NULL
GROUP BY ALL
