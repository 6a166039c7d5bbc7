-- The model features, numbers first.
SELECT feature, is_numeric, row_number() OVER (ORDER BY NOT is_numeric, place) AS position
FROM (SELECT column_name AS feature, column_type != 'VARCHAR' AS is_numeric, row_number() OVER () AS place
      FROM (DESCRIBE SELECT * EXCLUDE (row_no, cycle_month, customer_id), '' AS age_group FROM active_base))
