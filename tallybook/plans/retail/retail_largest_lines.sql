SELECT (row_number() OVER (
           ORDER BY tot_sales DESC, date_serial, store_nbr, lylty_card_nbr, prod_name, prod_qty, lifestage,
                    premium_customer
       ))::INT AS place,
       * EXCLUDE (sale_date)
FROM {{retail_clean_transactions}}
QUALIFY place <= 15
