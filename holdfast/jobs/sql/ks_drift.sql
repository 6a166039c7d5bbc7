SELECT week_start, feature, n_baseline, n_production, statistic, p_value, drift_detected
FROM {{weekly_drift}} WHERE feature_type = 'numeric'
