WITH source AS (FROM active_base QUALIFY row_no = min(row_no) OVER (PARTITION BY cycle_month, customer_id)),
uncleaned AS {{gaps_as_null}}
FROM {{value_rules}}
