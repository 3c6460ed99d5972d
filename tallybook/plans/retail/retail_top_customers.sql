SELECT (row_number() OVER (ORDER BY sum(cents) DESC, lylty_card_nbr))::INT AS place,
       lylty_card_nbr,
       count(*) AS line_count,
       sum(cents) / 100 AS total_sales
FROM {{lines_in_cents}}
GROUP BY lylty_card_nbr
QUALIFY place <= 10
