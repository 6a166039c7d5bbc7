SELECT week_start, feature, n_rows AS n_production, n_categories, statistic, p_value, drift_detected
FROM {{weekly_drift}} WHERE feature_type = 'categorical'
