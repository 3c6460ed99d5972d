SELECT store_nbr,
       sum(cents) / 100 AS total_sales,
       (row_number() OVER (ORDER BY sum(cents) DESC, store_nbr))::INT AS place,
       (row_number() OVER (ORDER BY sum(cents), store_nbr))::INT AS place_from_bottom,
       place <= 10 AS top_ten,
       place_from_bottom <= 10 AS bottom_ten
FROM {{lines_in_cents}}
WHERE store_nbr IS NOT NULL
GROUP BY store_nbr
