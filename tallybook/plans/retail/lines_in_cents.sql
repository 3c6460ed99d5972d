-- The cleaned lines with their amount in whole cents, a missing one as 0.
SELECT *, coalesce(tot_sales::VARCHAR::DECIMAL(20, 2) * 100, 0)::BIGINT AS cents FROM {{retail_clean_transactions}}
