WITH cells AS (
    FROM (SELECT regexp_replace(COLUMNS(* EXCLUDE (row_no))::VARCHAR, '^-0\.0$', '0.0') FROM {{snapshot_values}})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT column_name,
       CASE WHEN column_name LIKE '%_date' THEN 'date' WHEN column_type = 'VARCHAR' THEN 'text' ELSE 'numeric' END AS kind,
       count(*) - count(value) AS n_missing,
       100 * n_missing / count(*) AS missing_pct,
       count(DISTINCT value) AS n_distinct,
       n_distinct / count(*) AS distinct_ratio,
       if(n_missing > 0, row_number() OVER (ORDER BY n_missing DESC, column_name), NULL)::INT AS missing_rank
FROM cells JOIN (DESCRIBE subscribers) USING (column_name)
GROUP BY column_name, column_type
