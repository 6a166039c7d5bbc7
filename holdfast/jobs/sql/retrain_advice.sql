WITH baseline AS {{cleaned_snapshot}},
production AS (SELECT {'week_start': week_start, 'model_version': model_version} AS grp, * FROM {{cleaned_inputs}}),
reasons AS (
    SELECT grp.*, drift_ratio, (grp.week_start + 7 - (trained_at AT TIME ZONE 'UTC')::DATE)::INT AS model_age_days,
           CASE WHEN model_age_days > 90 THEN ['model_age', 'medium'] WHEN drift_ratio > 0.3 THEN ['strong_drift', 'high']
                WHEN drift_ratio > 0.1 THEN ['moderate_drift', 'medium'] ELSE ['healthy', 'low'] END AS verdict
    FROM {{drift_verdicts}} LEFT JOIN served_models ON served_models.model_version = grp.model_version)
SELECT * EXCLUDE (verdict), verdict[1] != 'healthy' AS should_retrain, verdict[1] AS reason, verdict[2] AS retrain_cost FROM reasons
