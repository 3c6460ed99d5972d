SELECT CASE WHEN is_line IS NULL THEN 'unused_card'
            WHEN is_record THEN 'matched'
            WHEN lylty_card_nbr IS NULL THEN 'no_card'
            ELSE 'unknown_card' END AS status,
       lylty_card_nbr, date_serial, store_nbr, prod_name, prod_qty, tot_sales, lifestage, premium_customer
FROM (SELECT *, true AS is_line FROM store_transactions)
FULL JOIN (SELECT *, true AS is_record FROM loyalty_cards) USING (lylty_card_nbr)
