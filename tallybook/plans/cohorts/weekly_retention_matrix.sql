PIVOT (SELECT DISTINCT first_week, 'w' || week_number AS week, user_pseudo_id FROM {{weekly_cohort_index}})
ON week IN ('w0', 'w1', 'w2', 'w3', 'w4', 'w5', 'w6', 'w7', 'w8', 'w9', 'w10', 'w11', 'w12', 'w13')
USING count(*)
GROUP BY first_week
