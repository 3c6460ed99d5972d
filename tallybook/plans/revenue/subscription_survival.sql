WITH months AS (
    SELECT user_id, game_name, year(payment_date) * 12 + month(payment_date) AS paid, sum(revenue_amount_usd) AS amount
    FROM game_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
    GROUP BY ALL
), spells AS (
    SELECT game_name, list(amount ORDER BY paid) AS amounts, max(paid) = (SELECT max(paid) FROM months) AS is_running
    FROM (SELECT *, paid - row_number() OVER (PARTITION BY user_id, game_name ORDER BY paid) AS run FROM months)
    GROUP BY user_id, game_name, run
), reached AS (
    SELECT game_name, month_no::INT AS month_no, count(*) AS spells,
           count(*) FILTER (month_no = len(amounts) AND NOT is_running) AS ended,
           count(*) FILTER (month_no = len(amounts) AND is_running) AS running,
           avg(amounts[month_no]) AS arppu
    FROM (SELECT *, generate_subscripts(amounts, 1) AS month_no FROM spells)
    GROUP BY game_name, month_no
), curves AS (
    SELECT *, coalesce(product(1 - ended / nullif(spells - running, 0)) OVER earlier, 1) AS survival
    FROM reached
    WINDOW earlier AS (PARTITION BY game_name ORDER BY month_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, sum(survival * arppu) OVER (PARTITION BY game_name ORDER BY month_no) AS expected_revenue FROM curves
