WITH uncleaned AS (FROM {{snapshot_values}} QUALIFY row_no = min(row_no) OVER (PARTITION BY customer_id))
FROM {{value_rules}}
