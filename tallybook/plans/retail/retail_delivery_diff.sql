SELECT date_serial, store_nbr, lylty_card_nbr, prod_name, prod_qty, tot_sales,
       count(*) FILTER (is_old) AS old_copies,
       count(*) FILTER (NOT is_old) AS new_copies,
       least(old_copies, new_copies) AS kept,
       new_copies - kept AS added,
       old_copies - kept AS removed
FROM (
    SELECT *, true AS is_old FROM store_transactions
    UNION ALL BY NAME
    SELECT DISTINCT *, false AS is_old FROM {{joined_lines}}
)
GROUP BY date_serial, store_nbr, lylty_card_nbr, prod_name, prod_qty, tot_sales
HAVING old_copies <> new_copies
