SELECT DISTINCT *
FROM {{joined_lines}}
WHERE lylty_card_nbr = (SELECT lylty_card_nbr FROM {{retail_top_customers}} WHERE place = 1)
