SELECT week_start, feature, n_bins, psi, if(psi < 0.1, 'stable', if(psi > 0.2, 'drifted', 'investigate')) AS stability
FROM {{weekly_drift}} WHERE feature_type = 'numeric'
