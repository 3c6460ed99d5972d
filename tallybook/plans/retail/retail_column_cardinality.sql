WITH lines AS (SELECT * FROM {{joined_lines}})
SELECT *,
       (SELECT count(*) FROM lines) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lines)) AS distinct_rows,
       8 AS column_count
FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM lines) ON COLUMNS(*) INTO NAME column_name VALUE distinct_values)
