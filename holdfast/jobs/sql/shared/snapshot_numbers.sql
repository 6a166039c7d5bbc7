-- One row per numeric cell of the snapshot, with gaps as null.
SELECT row_no::BIGINT AS row_no, churn::INT AS churn, column_name, nullif(try_cast(value AS DOUBLE), 'nan'::DOUBLE) AS value
FROM (SELECT COLUMNS(*)::VARCHAR FROM subscribers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, churn))))
WHERE column_name IN (SELECT column_name FROM (DESCRIBE subscribers) WHERE column_type != 'VARCHAR')
