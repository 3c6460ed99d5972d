SELECT DISTINCT date_serial,
       CASE WHEN date_serial BETWEEN 0 AND 2958465 THEN DATE '1899-12-30' + date_serial END AS sale_date,
       * EXCLUDE (date_serial)
FROM {{joined_lines}}
