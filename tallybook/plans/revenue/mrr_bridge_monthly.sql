WITH ledger AS (SELECT * FROM {{revenue_ledger_refresh}})
SELECT revenue_month,
       (SELECT coalesce(sum(amount), 0) FROM ledger AS earlier
        WHERE revenue_type = 'MRR' AND earlier.revenue_month + INTERVAL 1 MONTH = ledger.revenue_month) AS opening_mrr,
       sum(if(revenue_type = 'New MRR', amount, 0)) AS new_mrr,
       sum(if(revenue_type = 'back_from_churn_revenue', amount, 0)) AS returned_mrr,
       sum(if(revenue_type = 'Expansion MRR', amount, 0)) AS expansion_mrr,
       sum(if(revenue_type = 'Contraction MRR', amount, 0)) AS contraction_mrr,
       sum(if(revenue_type = 'Churned revenue', amount, 0)) AS churned_mrr,
       sum(if(revenue_type = 'MRR', amount, 0)) AS mrr
FROM ledger
GROUP BY revenue_month
