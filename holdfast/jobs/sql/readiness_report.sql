SELECT column_name,
       CASE column_name WHEN 'customer_id' THEN 'id' WHEN 'churn' THEN 'target' ELSE 'feature' END AS column_role,
       missing_pct, distinct_ratio,
       n_distinct + (n_missing > 0)::INT <= 1 AS is_constant,
       distinct_ratio > 0.3 AS high_cardinality,
       column_name IN ('churn_probability', 'retention_offer_made', 'retention_offer_accepted') AS potential_leakage,
       column_name IN ('usage_delta_pct', 'days_past_due', 'support_calls_30d', 'support_calls_90d', 'complaints_30d',
                       'tickets_open_30d', 'days_since_last_usage', 'days_since_last_interaction') AS time_sensitive,
       CASE WHEN column_role = 'id' THEN 'remove' WHEN potential_leakage THEN 'exclude'
            WHEN time_sensitive THEN 'govern_window' ELSE 'ok' END AS advice
FROM {{column_profile}}
