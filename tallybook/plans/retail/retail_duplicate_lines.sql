WITH lines AS (SELECT * FROM {{joined_lines}})
SELECT * FROM lines EXCEPT ALL SELECT DISTINCT * FROM lines
