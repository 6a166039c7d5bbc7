WITH kept AS (FROM {{snapshot_values}} QUALIFY row_no = min(row_no) OVER (PARTITION BY customer_id)),
stages AS (
    SELECT 'kept' AS stage, * FROM kept
    UNION ALL SELECT 'blanked', * FROM {{blanked_snapshot}}
    UNION ALL SELECT 'repaired', * FROM {{repaired_snapshot}}),
cells AS (
    SELECT row_no, name,
           max(value) FILTER (stage = 'kept') AS kept,
           max(value) FILTER (stage = 'blanked') AS blanked,
           max(value) FILTER (stage = 'repaired') AS repaired
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM stages) ON COLUMNS(* EXCLUDE (stage, row_no)))
    GROUP BY ALL),
rules(rule_kind, rule_name) AS (
    SELECT 'range', unnest(['age', 'monthly_charges', 'avg_signal_quality', 'call_drop_rate', 'nps_score',
                            'csat_score', 'tenure_months', 'months_to_contract_end', 'months_to_loyalty_end'])
    UNION ALL SELECT 'category', unnest(['plan_type', 'payment_method', 'internet_service', 'billing_type', 'nps_category'])
    UNION ALL SELECT 'repair', unnest(['months_to_loyalty_end', 'default_flag', 'retention_offer_made']))
SELECT rule_kind, rule_name,
       count(*) FILTER (if(rule_kind = 'repair', repaired, kept) IS DISTINCT FROM blanked) AS n_rows
FROM rules LEFT JOIN cells ON name = rule_name
GROUP BY ALL
UNION ALL
SELECT 'dedup', unnest(['rows_before', 'exact_copies', 'surplus_ids', 'rows_after']),
       unnest([n_rows, surplus_rows, surplus_ids, n_rows - surplus_ids])
FROM {{table_overview}}
