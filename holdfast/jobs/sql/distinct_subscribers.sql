SELECT row_no, customer_id, churn
FROM (SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM {{snapshot_values}} GROUP BY ALL)
