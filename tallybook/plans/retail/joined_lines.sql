-- Every till line with every segment row of its card, repeats included.
SELECT * FROM store_transactions JOIN loyalty_cards USING (lylty_card_nbr)
