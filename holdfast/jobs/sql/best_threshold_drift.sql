WITH scored AS (
    SELECT date_trunc('week', logged_at AT TIME ZONE 'UTC')::DATE AS grp, actual_churn AS churn, probability
    FROM {{prediction_outcomes}})
SELECT grp AS week_start, n_rows AS n_predictions, threshold_pct AS best_threshold_pct, net_value,
       threshold_pct - first_value(threshold_pct) OVER (ORDER BY grp) AS shift_pct,
       if(abs(shift_pct) > 10, 'critical', if(abs(shift_pct) > 5, 'warning', 'ok')) AS alert_level
FROM {{sweep}} WHERE is_best
