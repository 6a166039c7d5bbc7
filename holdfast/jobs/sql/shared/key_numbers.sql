FROM {{snapshot_numbers}}
WHERE column_name IN ('tenure_months', 'monthly_charges', 'usage_delta_pct', 'support_calls_90d', 'nps_score')
