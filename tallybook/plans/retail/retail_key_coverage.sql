WITH used AS (
    SELECT DISTINCT lylty_card_nbr FROM store_transactions WHERE lylty_card_nbr IS NOT NULL
), known AS (
    SELECT lylty_card_nbr, count(*) AS records FROM loyalty_cards WHERE lylty_card_nbr IS NOT NULL GROUP BY ALL
)
SELECT (SELECT count(*) FROM used) AS transaction_cards,
       (SELECT count(*) FROM known) AS customer_cards,
       (SELECT count(*) FROM used JOIN known USING (lylty_card_nbr)) AS matched_cards,
       (SELECT count(*) FROM used ANTI JOIN known USING (lylty_card_nbr)) AS transaction_only,
       (SELECT count(*) FROM known ANTI JOIN used USING (lylty_card_nbr)) AS customer_only,
       (SELECT count(*) FROM known WHERE records > 1) AS repeated_customer_cards,
       (SELECT count(*) FROM store_transactions ANTI JOIN known USING (lylty_card_nbr)) AS unmatched_lines
